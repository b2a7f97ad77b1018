"""Headline figures on a stream, from per-day distinct-count sketches.

A streaming aggregation keeps, per event day, the row counts and one
HyperLogLog sketch each for users and pages (a few kilobytes per day of
state). Every micro-batch upserts the days it changed into a sketches table
partitioned by day; figures for any run of whole days are then read by
merging the stored sketches, without touching event rows again.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changefeed.functions.timecols import parse_instant
from changefeed.operators.marts import SKETCH_LG_K, daily_distinct_sketches


def start_daily_sketches(staged: DataFrame, sketches_path: str, checkpoint: str, lg_k: int = SKETCH_LG_K,
                         trigger: dict | None = None):
    """Keep the per-day counts and sketches of a stream of staged rows up to date in ``sketches_path``."""
    daily = daily_distinct_sketches(staged, lg_k)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        (batch.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("event_date").parquet(sketches_path))

    writer = daily.writeStream.outputMode("update").foreachBatch(upsert).option("checkpointLocation", checkpoint)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def kpis_from_sketches(spark: SparkSession, sketches_path: str, as_of, days: int = 30) -> DataFrame:
    """Events, edits, bot share and estimated distinct users and pages over whole days.

    Covers the days from (day of ``as_of``) - ``days`` onwards, later days
    included, merged from the stored sketches.
    """
    first_day = parse_instant(as_of).date() - _dt.timedelta(days=days)
    stored = spark.read.parquet(sketches_path).where(F.col("event_date") >= F.lit(first_day))
    return stored.agg(
        F.coalesce(F.sum("events"), F.lit(0)).cast("bigint").alias("total_events"),
        F.coalesce(F.sum("edits"), F.lit(0)).cast("bigint").alias("total_edits"),
        F.try_divide(F.sum("bot_events").cast("double"), F.sum("events").cast("double")).alias("bot_share"),
        F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("users_sketch")), F.lit(0)).alias("users_estimate"),
        F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("pages_sketch")), F.lit(0)).alias("pages_estimate"),
    )
