"""Hours in which a wiki was much quieter or busier than at the same hour of the days before."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changefeed.functions.timecols import hour_start, to_utc_literal

JUDGED_DAYS = 7
PAST_DAYS = 28
DEVIATIONS = 3


def unusual_hours(raw: DataFrame, end: _dt.datetime) -> DataFrame:
    """Hours of the week up to ``end`` (a full hour) with more than 3 deviations from the past 28 days' mean.

    Columns: wiki, event_hour, events, expected, direction. Rows are counted per wiki and hour first; each count then
    goes to the few judged hours that it takes part in, so hours without rows need no row of their own. The comparison
    is between whole numbers: both sides are multiplied by the number of past days and squared.
    """
    first = end - _dt.timedelta(days=JUDGED_DAYS)
    in_range = (F.col("event_ts") >= to_utc_literal(first - _dt.timedelta(days=PAST_DAYS))) & (
        F.col("event_ts") < to_utc_literal(end))
    counts = raw.where(in_range & F.col("wiki").isNotNull()).groupBy("wiki", hour_start(F.col("event_ts")).alias("hour")).agg(
        F.count("*").alias("n"))
    later = F.explode(F.sequence(F.lit(0), F.lit(PAST_DAYS))).alias("days_later")
    spread = counts.select("wiki", "n", "hour", later).withColumn(
        "event_hour", F.timestamp_seconds(F.unix_seconds("hour") + F.col("days_later") * 86400)).where(
        (F.col("event_hour") >= to_utc_literal(first)) & (F.col("event_hour") < to_utc_literal(end)))
    own, past = F.col("days_later") == 0, F.col("days_later") > 0
    exact = F.col("n").cast("decimal(18,0)")
    sums = spread.groupBy("wiki", "event_hour").agg(
        F.sum(F.when(own, F.col("n")).otherwise(0)).alias("events"),
        F.coalesce(F.sum(F.when(past, F.col("n"))), F.lit(0)).alias("total"),
        F.coalesce(F.sum(F.when(past, exact * exact)), F.lit(0)).cast("decimal(38,0)").alias("squares"))
    total = F.col("total").cast("decimal(18,0)")
    apart = (F.col("events") * PAST_DAYS).cast("decimal(18,0)") - total
    variance = F.greatest(F.col("squares") * PAST_DAYS - total * total, F.lit(PAST_DAYS**2).cast("decimal(38,0)"))
    return sums.where(apart * apart > variance * DEVIATIONS**2).select(
        "wiki", "event_hour", "events", (F.col("total") / PAST_DAYS).alias("expected"),
        F.when(apart > 0, "surge").otherwise("drop").alias("direction"))
