"""Topic-side jobs: curation into the lake, rejects, arrival lateness, replays, markers, backfill.

Reads the retained raw event topic ``change_messages`` (offset, partition,
broker_ts, value) from a tables folder. The batch jobs give the same rows
the streaming curation appends; see ``changefeed.streaming.curate``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from changefeed.operators import curate, topic_audit
from changefeed.plans.defaults import DEFAULT_SINCE, DEFAULT_UNTIL
from changefeed.functions.timecols import whole_hours
from changefeed.sources.lake import replace_lake_hours
from changefeed.sources.tables import read_table

TOPIC_TABLE = "change_messages"


def _topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, TOPIC_TABLE)


def curate_topic_to_lake(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every valid event of the topic as a lake row (replays kept as repeated rows)."""
    return curate.curate_events(_topic(spark, tables_dir))


def quarantine_rejected_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every message curation rejects, unchanged, with the first reason that applies."""
    return curate.rejected_messages(_topic(spark, tables_dir))


def enrich_topic_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The wide event table: one typed row per distinct event of the topic, with revision, size and comment."""
    return curate.wide_events(_topic(spark, tables_dir))


def late_arrivals_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per event hour, valid events and those that arrived after the hour closed."""
    curated = curate.curate_events(_topic(spark, tables_dir), keep=("broker_ts",))
    return curate.late_arrivals(curated)


def message_replays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payload texts published more than once on the topic."""
    return curate.message_replays(read_table(spark, tables_dir, TOPIC_TABLE))


def find_capture_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of source events that never reached the topic, with the arrivals around them, so they can be fetched again."""
    return topic_audit.capture_gaps(_topic(spark, tables_dir))


def track_event_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every field that events carry, with its types and first and last sight, to notice when the source changes."""
    return topic_audit.event_schema(_topic(spark, tables_dir))


def announce_lake_partitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One marker record per lake hour partition that received curated rows."""
    return curate.partition_markers(curate.curate_events(_topic(spark, tables_dir)))


def backfill_lake_hours(spark: SparkSession, tables_dir: str, since=DEFAULT_SINCE, until=DEFAULT_UNTIL,
                        lake_path: str | None = None, markers_path: str | None = None) -> DataFrame:
    """Curated rows of ``[since, until)`` rebuilt from the retained topic in one batch.

    With ``lake_path`` every hour that the range touches is rebuilt whole, in
    the dt/hour partitions of the lake (dynamic partition overwrite), and each
    rewritten partition gets a marker record under ``markers_path``.
    """
    curated = curate.curate_events(_topic(spark, tables_dir))
    if lake_path is not None:
        replace_lake_hours(curate.events_in_range(curated, *whole_hours(since, until)), lake_path, markers_path)
    return curate.events_in_range(curated, since, until)


MESSAGE_REPLAYS_SQL = """
SELECT value, count(*) AS copies, min("offset") AS first_offset, max("offset") AS last_offset,
       min(broker_ts) AT TIME ZONE 'UTC' AS first_broker_ts, max(broker_ts) AT TIME ZONE 'UTC' AS last_broker_ts
FROM change_messages WHERE value IS NOT NULL GROUP BY value HAVING count(*) >= 2
"""
