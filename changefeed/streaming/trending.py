"""Pages that most people are editing: a top list per hour that follows the stream.

The streaming state remembers who edited which page in which hour, so replays and restarts change nothing and late
events count in their own hour. The number of editors of a page only grows. An hour's new list is therefore the best of
its old list and of the pages that changed, and no other page needs to be looked at.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from changefeed.functions.timecols import hour_start
from changefeed.operators.curate import curate_events
from changefeed.operators.marts import EDIT, TOP_PAGES
from changefeed.session import checkpoint_root

PAGE = ("event_hour", "wiki", "title")
LISTED = "event_hour timestamp, rank int, wiki string, title string, editors long, batch_id long"


def page_editors(events: DataFrame) -> DataFrame:
    """People per page and hour, of a stream or table of lake rows: event_hour, wiki, title, editors."""
    edits = events.where((F.col("type") == EDIT) & ~F.col("bot") & F.col("title").isNotNull() & F.col(
        "user_name").isNotNull()).select(hour_start(F.col("event_ts")).alias("event_hour"), "wiki", "title", "user_name")
    return edits.dropDuplicates([*PAGE, "user_name"]).groupBy(*PAGE).agg(F.count("*").alias("editors"))


def top_pages_per_hour(editors: DataFrame, top: int = TOP_PAGES) -> DataFrame:
    order = Window.partitionBy("event_hour").orderBy(F.desc("editors"), "wiki", "title")
    return editors.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).select(
        "event_hour", "rank", "wiki", "title", "editors")


def _lists(spark: SparkSession, path: str, before: int | None = None) -> DataFrame | None:
    """The latest list of each hour, written before batch ``before``."""
    try:
        stored = spark.read.schema(LISTED).parquet(path)
    except AnalysisException:
        return None
    stored = stored if before is None else stored.where(F.col("batch_id") < before)
    latest = stored.groupBy("event_hour").agg(F.max("batch_id").alias("batch_id"))
    return stored.join(latest, ["event_hour", "batch_id"]).drop("batch_id")


def start_trending_pages(topic: DataFrame, lists_path: str, checkpoint: str, top: int = TOP_PAGES,
                         trigger: dict | None = None):
    """Keep the top pages of every hour of a topic stream current under ``lists_path``.

    Each batch writes the lists of the hours it changed under its own number; running it again replaces just those.
    """
    checkpoint_root(topic.sparkSession)

    def update(changed: DataFrame, batch_id: int) -> None:
        changed = changed.select(*PAGE, "editors").checkpoint()
        old = _lists(changed.sparkSession, lists_path, batch_id)
        if old is not None:
            old = old.join(changed.select("event_hour").distinct(), "event_hour", "left_semi").select(*PAGE, "editors")
            changed = changed.union(old).groupBy(*PAGE).agg(F.max("editors").alias("editors"))
        top_pages_per_hour(changed, top).write.mode("overwrite").parquet(f"{lists_path.rstrip('/')}/batch_id={batch_id}")

    writer = page_editors(curate_events(topic)).writeStream.outputMode("update").foreachBatch(update).option(
        "checkpointLocation", checkpoint)
    return (writer.trigger(**trigger) if trigger else writer).start()


def trending_pages(spark: SparkSession, lists_path: str) -> DataFrame:
    """The current top pages of every hour: event_hour, rank, wiki, title, editors."""
    lists = _lists(spark, lists_path)
    if lists is None:
        return spark.createDataFrame([], LISTED).drop("batch_id")
    return lists.select("event_hour", "rank", "wiki", "title", "editors")
