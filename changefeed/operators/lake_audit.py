"""Views of the lake's object listing and contents: retention, usage, late files, reconciliation."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changefeed.functions.paths import MARKER_NAME, is_data_object, is_marker
from changefeed.functions.timecols import hour_start, parse_instant, seconds_between, to_utc_literal
from changefeed.operators.readiness import objects_under

RETENTION_DAYS = 1
# A lake day folder: the date text of names under stream/dt=YYYY-MM-DD/.
_DAY_FOLDER = r"^stream/dt=(\d{4}-\d{2}-\d{2})/"


def expired_objects(inventory: DataFrame, as_of, days: int = RETENTION_DAYS) -> DataFrame:
    """Objects created at or before ``as_of - days``; nothing is deleted."""
    cutoff = to_utc_literal(parse_instant(as_of) - _dt.timedelta(days=days))
    return inventory.where(F.col("created_at") <= cutoff).select("bucket", "name", "generation", "size", "created_at")


def usage_by_day(inventory: DataFrame) -> DataFrame:
    """Objects, data files and data bytes per bucket and lake day folder."""
    dt = F.regexp_extract(F.col("name"), _DAY_FOLDER, 1)
    data = is_data_object(F.col("name"))
    return (
        inventory.select("bucket", dt.alias("dt"), data.alias("_data"), F.coalesce("size", F.lit(0)).alias("_size"))
        .where(F.col("dt") != "")
        .groupBy("bucket", "dt")
        .agg(
            F.count(F.lit(1)).alias("objects"),
            F.count_if("_data").alias("data_files"),
            F.sum(F.when(F.col("_data"), F.col("_size")).otherwise(F.lit(0))).cast("bigint").alias("data_bytes"),
        )
    )


def first_marker_times(parsed_notices: DataFrame) -> DataFrame:
    """Per (bucket, prefix) the earliest notice time of its completion marker, any generation."""
    markers = parsed_notices.where(is_marker(F.col("object")))
    prefix = F.expr(f"substring(object, 1, length(object) - {len(MARKER_NAME)})")
    return markers.groupBy("bucket", prefix.alias("prefix")).agg(F.min("publish_time").alias("first_marker_at"))


def late_files(parsed_notices: DataFrame, inventory: DataFrame) -> DataFrame:
    """Data files created after their folder's first marker notice."""
    data = inventory.where(is_data_object(F.col("name"))).select("bucket", "name", "generation", "created_at")
    pairs = objects_under(data, first_marker_times(parsed_notices))
    return pairs.where(F.col("created_at") > F.col("first_marker_at")).select(
        "bucket", "name", "generation", "created_at", "first_marker_at",
        seconds_between(F.col("created_at"), F.col("first_marker_at")).alias("delay_seconds"),
    )


def hourly_reconciliation(lake_rows: DataFrame, raw: DataFrame) -> DataFrame:
    """Lake and raw-table row counts per event hour; each side is counted before the join."""
    lake = lake_rows.groupBy(hour_start(F.col("event_ts")).alias("event_hour")).agg(
        F.count(F.lit(1)).alias("lake_count"))
    wh = raw.groupBy(hour_start(F.col("event_ts")).alias("event_hour")).agg(F.count(F.lit(1)).alias("raw_count"))
    joined = lake.join(wh, "event_hour", "full_outer")
    lake_count = F.coalesce(F.col("lake_count"), F.lit(0))
    raw_count = F.coalesce(F.col("raw_count"), F.lit(0))
    return joined.select("event_hour", lake_count.alias("lake_count"), raw_count.alias("raw_count"),
                         (raw_count - lake_count).alias("diff"))
