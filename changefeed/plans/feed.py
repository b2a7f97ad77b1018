"""Feed-side jobs over captured server-sent-event lines (``feed_lines``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from changefeed.operators import feed
from changefeed.sources.tables import read_table

FEED_TABLE = "feed_lines"


def capture_feed_to_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The topic messages the captured lines yield: one JSON payload per valid data line."""
    return feed.extract_payloads(read_table(spark, tables_dir, FEED_TABLE))


def feed_resume_cursors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per connection, the event id a reconnect resumes from."""
    return feed.resume_cursors(read_table(spark, tables_dir, FEED_TABLE))


FEED_RESUME_CURSORS_SQL = """
WITH lines AS (
  SELECT stream_id, line_no,
         regexp_replace(line, '^[\\s\\x{85}\\x{a0}\\x{1680}\\x{2000}-\\x{200a}\\x{2028}\\x{2029}\\x{202f}\\x{205f}\\x{3000}\\x{0b}\\x{1c}-\\x{1f}]+|[\\s\\x{85}\\x{a0}\\x{1680}\\x{2000}-\\x{200a}\\x{2028}\\x{2029}\\x{202f}\\x{205f}\\x{3000}\\x{0b}\\x{1c}-\\x{1f}]+$', '', 'g') AS l
  FROM feed_lines
),
ids AS (
  SELECT stream_id, line_no,
         regexp_replace(substr(l, 4), '^[\\s\\x{85}\\x{a0}\\x{1680}\\x{2000}-\\x{200a}\\x{2028}\\x{2029}\\x{202f}\\x{205f}\\x{3000}\\x{0b}\\x{1c}-\\x{1f}]+|[\\s\\x{85}\\x{a0}\\x{1680}\\x{2000}-\\x{200a}\\x{2028}\\x{2029}\\x{202f}\\x{205f}\\x{3000}\\x{0b}\\x{1c}-\\x{1f}]+$', '', 'g') AS v
  FROM lines WHERE starts_with(l, 'id:')
)
SELECT s.stream_id, arg_max(i.v, i.line_no) AS last_event_id
FROM (SELECT DISTINCT stream_id FROM feed_lines) s LEFT JOIN ids i ON i.stream_id = s.stream_id AND i.v <> ''
GROUP BY s.stream_id
"""
