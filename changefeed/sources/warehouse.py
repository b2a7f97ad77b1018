"""The raw warehouse table and the staging table.

Both are Parquet tables partitioned by day (``event_date``) and sorted within
each file by their clustering columns, so a time-bounded scan prunes whole
day folders and the remaining filters use Parquet row-group statistics.
"""

from __future__ import annotations

import datetime as _dt
import time as _time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from changefeed.functions.timecols import parse_instant, to_utc_literal
from changefeed.schemas import RAW_COLUMNS, STAGING, STAGING_COLUMNS
from changefeed.session import apply_required_conf

DAY_COLUMN = "event_date"
LOAD_COLUMN = "load_id"
FILE_COLUMN = "object_name"
RAW_CLUSTER = ("wiki", "namespace_id")
STAGING_CLUSTER = ("wiki", "event_type", "namespace_id")

# Upper bound on rows per output file, so no single task writes an unbounded file.
MAX_ROWS_PER_FILE = 5_000_000


class UnboundedScanError(ValueError):
    """Raised when a raw-table scan is requested without a lower time bound."""


def _clustered_by_day(df: DataFrame, cluster: tuple[str, ...]) -> DataFrame:
    """Range-partition by day, clustering keys and event time, then sort within partitions.

    Range boundaries come from a sample, so a hot day or wiki is spread over
    several tasks; the trailing ``event_ts`` lets even one hot (day, wiki,
    namespace) combination be split by time. Files stay sorted by the
    clustering keys, which keeps Parquet min/max statistics selective.
    """
    keys = [DAY_COLUMN, *cluster, "event_ts"]
    return df.repartitionByRange(*keys).sortWithinPartitions(*keys)


def write_raw_table(df: DataFrame, path: str, mode: str = "append",
                    extra_partitions: tuple[str, ...] = (), extra_columns: tuple[str, ...] = ()) -> None:
    """Append (or overwrite) rows of the seven raw columns, partitioned by event day.

    Rows without ``event_ts`` are refused: the write fails instead of
    storing them. ``extra_partitions`` adds partition columns after the day
    (a load id, for example) so a retry can replace exactly its own output;
    ``extra_columns`` are stored beside the raw ones (the lake file, for example).
    """
    checked = df.withColumn(
        "event_ts",
        F.when(F.col("event_ts").isNotNull(), F.col("event_ts"))
        .otherwise(F.raise_error(F.lit("raw table row without event_ts"))),
    )
    out = checked.select(*RAW_COLUMNS, *extra_columns, *extra_partitions).withColumn(DAY_COLUMN, F.to_date("event_ts"))
    (
        _clustered_by_day(out, RAW_CLUSTER)
        .write.mode(mode)
        # An overwrite replaces only the partitions this write produces.
        .option("partitionOverwriteMode", "dynamic")
        .option("maxRecordsPerFile", MAX_ROWS_PER_FILE)
        .partitionBy(DAY_COLUMN, *extra_partitions)
        .parquet(path)
    )


def scan_raw(spark: SparkSession, path: str, since, until=None, keep: tuple[str, ...] = ()) -> DataFrame:
    """Rows of the raw table with ``since <= event_ts`` (and ``< until`` when given).

    ``since`` is required. When the table is partitioned by day the same bound
    is applied to the day column, so only the day folders it touches are read;
    the ``event_ts`` predicate is pushed to the Parquet reader as well.
    ``keep`` names text columns to return beside the raw ones, null in files without them.
    """
    if since is None:
        raise UnboundedScanError("a raw-table scan needs a lower time bound (since)")
    apply_required_conf(spark)
    lo = parse_instant(since)
    df = spark.read.parquet(path)
    if keep:
        schema = StructType([f for f in df.schema if f.name not in keep] + [StructField(c, StringType()) for c in keep])
        df = spark.read.schema(schema).parquet(path)
    cond = F.col("event_ts") >= to_utc_literal(lo)
    if until is not None:
        hi = parse_instant(until)
        cond = cond & (F.col("event_ts") < to_utc_literal(hi))
    if DAY_COLUMN in df.columns:
        day_cond = F.col(DAY_COLUMN) >= F.lit(lo.date())
        if until is not None:
            day_cond = day_cond & (F.col(DAY_COLUMN) <= F.lit(hi.date()))
        cond = day_cond & cond
    return df.where(cond).select(*[F.col(c).cast("bigint").alias(c) if c == "namespace_id" else F.col(c)
                                   for c in (*RAW_COLUMNS, *keep)])


def materialize_staging(stg: DataFrame, path: str) -> None:
    """Replace the whole staging table, partitioned by day and clustered.

    The overwrite is static (the whole folder), so days that left the window
    disappear.
    """
    (
        _clustered_by_day(stg.select(*STAGING_COLUMNS), STAGING_CLUSTER)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .option("maxRecordsPerFile", MAX_ROWS_PER_FILE)
        .partitionBy(DAY_COLUMN)
        .parquet(path)
    )


def read_staging(spark: SparkSession, path: str) -> DataFrame:
    """The staging table; the schema is given, so an empty table (no files) reads as no rows."""
    apply_required_conf(spark)
    return spark.read.schema(STAGING).parquet(path).select(*STAGING_COLUMNS)


def replace_raw_days(df: DataFrame, path: str, since, until) -> None:
    """Replace the raw table's days inside ``[since, until)`` with the rows of ``df``.

    A day that ``df`` has rows for is replaced whole, with the rows of every
    load it held; every other day is left untouched. Where the table is
    partitioned by load, rows keep the load that ``df`` names or go under one
    of their own, so loads, rebuilds and repairs can follow each other. A day with no replacement rows is kept as
    it is, since the source of a rebuild (the lake) keeps files for a short
    time only and an absent day more often means expired files than an empty
    day. ``df`` must not read the days it replaces.
    """
    lo, hi = parse_instant(since), parse_instant(until)
    if lo.time() != _dt.time(0) or hi.time() != _dt.time(0):
        raise ValueError("since and until must fall on UTC midnights to replace whole days")
    in_range = df.where((F.col("event_ts") >= to_utc_literal(lo)) & (F.col("event_ts") < to_utc_literal(hi)))
    known = [c for c in (FILE_COLUMN, LOAD_COLUMN) if c in df.columns]
    out = in_range.select(*RAW_COLUMNS, *known).withColumn(DAY_COLUMN, F.to_date("event_ts"))
    by_load = LOAD_COLUMN in df.sparkSession.read.parquet(path).columns
    if by_load and LOAD_COLUMN not in known:
        known.append(F.lit(f"rebuild-{_time.time_ns()}").alias(LOAD_COLUMN))
    for day in [r[0] for r in out.select(DAY_COLUMN).distinct().orderBy(DAY_COLUMN).collect()]:
        writer = (
            _clustered_by_day(out.where(F.col(DAY_COLUMN) == F.lit(day)), RAW_CLUSTER).select(*RAW_COLUMNS, *known)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "static")
            .option("maxRecordsPerFile", MAX_ROWS_PER_FILE)
        )
        (writer.partitionBy(LOAD_COLUMN) if by_load else writer).parquet(f"{path.rstrip('/')}/{DAY_COLUMN}={day}")
