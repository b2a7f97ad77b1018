"""The rolling staging window the marts read."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changefeed.functions.timecols import hour_start, parse_instant, to_utc_literal

STAGING_DAYS = 30


def window_start(as_of, days: int = STAGING_DAYS) -> _dt.datetime:
    """First instant inside a window of ``days`` ending at ``as_of`` (inclusive)."""
    return parse_instant(as_of) - _dt.timedelta(days=days)


def stage_events(raw: DataFrame, as_of, days: int = STAGING_DAYS) -> DataFrame:
    """Raw rows with ``event_ts >= as_of - days``, renamed and with day and hour columns.

    There is no upper bound: rows later than ``as_of`` stay. Duplicates stay,
    nulls pass through and text is kept exactly.
    """
    ts = F.col("event_ts")
    return raw.where(ts >= to_utc_literal(window_start(as_of, days))).select(
        ts.alias("event_ts"),
        F.to_date(ts).alias("event_date"),
        hour_start(ts).alias("event_hour"),
        F.col("wiki"),
        F.col("type").alias("event_type"),
        F.col("user_name"),
        F.col("bot").alias("is_bot"),
        F.col("title"),
        F.col("namespace_id").cast("bigint").alias("namespace_id"),
    )
