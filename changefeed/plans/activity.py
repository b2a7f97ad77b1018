"""Jobs about who edits what, and when: editors, sessions, bots, trending pages, and unusual hours."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from changefeed.functions.timecols import parse_instant
from changefeed.operators import bots, people, wiki_hours
from changefeed.plans.dashboard import RAW_TABLE, staged
from changefeed.plans.defaults import DEFAULT_AS_OF, DEFAULT_FIRST_WEEK
from changefeed.session import scratch_path
from changefeed.sources.tables import read_table_stream, table_path
from changefeed.sources.warehouse import scan_raw
from changefeed.streaming.trending import start_trending_pages, trending_pages


def active_editors_by_day(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, days: int = 30) -> DataFrame:
    """Daily, weekly and monthly active editors for each of the last ``days`` days, reaching back before them."""
    last_day = parse_instant(as_of).date()
    since = last_day - timedelta(days=days + max(people.ACTIVE_WINDOWS))
    return people.active_editors(scan_raw(spark, table_path(tables_dir, RAW_TABLE), since=since), last_day, days)


def user_activity_sessions(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF,
                           gap_seconds: int = people.SESSION_GAP_SECONDS) -> DataFrame:
    """Each user's sessions in the staging window: how long they work, and on how many pages."""
    return people.activity_sessions(staged(spark, tables_dir, as_of), gap_seconds)


def new_editor_retention(spark: SparkSession, tables_dir: str, since=DEFAULT_FIRST_WEEK, weeks: int = 6) -> DataFrame:
    """Of the people who begin to edit in a week, how many come back in each of the weeks after it."""
    start = date.fromisoformat(str(since))
    raw = scan_raw(spark, table_path(tables_dir, RAW_TABLE), since=str(start), until=str(start + timedelta(weeks=weeks)))
    return people.editor_retention(raw, start, weeks)


def find_unmarked_bots(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF,
                       features_path: str | None = None) -> DataFrame:
    """Every user's likeness to marked bots, to find bots that the dashboard counts as people.

    The users' features are written to ``features_path``, a new table that other models can use; without a path, to a
    new folder under the shared checkpoint root.
    """
    features = bots.user_features(staged(spark, tables_dir, as_of))
    path = features_path or scratch_path(spark, "user-features")
    features.write.parquet(path)
    return bots.bot_scores(spark.read.schema(features.schema).parquet(path))


def unusual_wiki_hours(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Hours of the last week in which a wiki fell silent or surged: outages, floods and double loads."""
    end = parse_instant(as_of).replace(minute=0, second=0, microsecond=0)
    since = end - timedelta(days=wiki_hours.JUDGED_DAYS + wiki_hours.PAST_DAYS)
    return wiki_hours.unusual_hours(scan_raw(spark, table_path(tables_dir, RAW_TABLE), since=since, until=end), end)


def live_trending_pages(spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Follow the topic as a stream until all of it is read; the ten pages with the most editors of each hour."""
    topic = read_table_stream(spark, tables_dir, "change_messages", max_files_per_trigger)
    lists = scratch_path(spark, "trending-pages")
    start_trending_pages(topic, lists, scratch_path(spark, "trending-checkpoint"),
                         trigger={"availableNow": True}).awaitTermination()
    return trending_pages(spark, lists)


ACTIVE_EDITORS_BY_DAY_SQL = """
WITH edits AS (
  SELECT DISTINCT user_name, CAST(event_ts AS DATE) AS edited FROM recentchanges
  WHERE type = 'edit' AND bot = false AND user_name IS NOT NULL
),
days AS (SELECT CAST(unnest(range(DATE '2026-01-20', DATE '2026-02-19', INTERVAL 1 DAY)) AS DATE) AS day)
SELECT day, count(DISTINCT user_name) FILTER (WHERE edited = day) AS active_1d,
       count(DISTINCT user_name) FILTER (WHERE edited > day - 7) AS active_7d,
       count(DISTINCT user_name) AS active_30d
FROM days LEFT JOIN edits ON edited <= day AND edited > day - 30
GROUP BY day
"""

USER_ACTIVITY_SESSIONS_SQL = """
WITH events AS (
  SELECT user_name, event_ts, type, title,
         lag(event_ts) OVER (PARTITION BY user_name ORDER BY event_ts) AS before
  FROM recentchanges WHERE user_name IS NOT NULL AND event_ts >= TIMESTAMP '2026-01-19 12:00:00'
),
numbered AS (
  SELECT *, count(*) FILTER (WHERE before IS NULL OR event_ts - before > INTERVAL 1 HOUR)
            OVER (PARTITION BY user_name ORDER BY event_ts) AS session
  FROM events
)
SELECT user_name, min(event_ts) AT TIME ZONE 'UTC' AS session_start, max(event_ts) AT TIME ZONE 'UTC' AS session_end,
       count(*) AS events, count(*) FILTER (WHERE type = 'edit') AS edits, count(DISTINCT title) AS pages
FROM numbered GROUP BY user_name, session
"""

NEW_EDITOR_RETENTION_SQL = """
WITH edits AS (
  SELECT DISTINCT user_name, (CAST(event_ts AS DATE) - DATE '2026-01-05') // 7 AS week FROM recentchanges
  WHERE type = 'edit' AND bot = false AND user_name IS NOT NULL
    AND event_ts >= TIMESTAMP '2026-01-05' AND event_ts < TIMESTAMP '2026-02-16'
),
firsts AS (SELECT user_name, min(week) AS first FROM edits GROUP BY user_name),
cohorts AS (SELECT first, count(*) AS joined FROM firsts GROUP BY first),
grid AS (SELECT first, joined, unnest(range(0, 6 - first)) AS weeks_later FROM cohorts)
SELECT CAST(DATE '2026-01-05' + CAST(grid.first * 7 AS INTEGER) AS DATE) AS cohort_start, weeks_later, joined,
       count(week) AS returned, count(week) / joined AS retention
FROM grid LEFT JOIN (SELECT first, week FROM firsts JOIN edits USING (user_name)) e
     ON e.first = grid.first AND week = grid.first + weeks_later
GROUP BY grid.first, weeks_later, joined
"""

UNUSUAL_WIKI_HOURS_SQL = """
WITH counts AS (
  SELECT wiki, date_trunc('hour', event_ts AT TIME ZONE 'UTC') AS hour, count(*) AS n
  FROM recentchanges WHERE wiki IS NOT NULL GROUP BY ALL
),
judged AS (
  SELECT wiki, event_hour
  FROM (SELECT DISTINCT wiki FROM counts),
       (SELECT unnest(range(TIMESTAMP '2026-02-11 12:00:00', TIMESTAMP '2026-02-18 12:00:00', INTERVAL 1 HOUR)) AS event_hour)
),
days AS (SELECT wiki, event_hour, unnest(range(0, 29)) AS back FROM judged),
filled AS (
  SELECT d.wiki, event_hour, back, coalesce(n, 0) AS n
  FROM days d LEFT JOIN counts c ON c.wiki = d.wiki AND c.hour = event_hour - to_days(CAST(back AS INTEGER))
),
sums AS (
  SELECT wiki, event_hour, CAST(sum(n) FILTER (WHERE back = 0) AS BIGINT) AS events,
         CAST(sum(n) FILTER (WHERE back > 0) AS BIGINT) AS total, CAST(sum(n * n) FILTER (WHERE back > 0) AS BIGINT) AS squares
  FROM filled GROUP BY ALL
)
SELECT wiki, event_hour, events, total / 28 AS expected, CASE WHEN 28 * events > total THEN 'surge' ELSE 'drop' END AS direction
FROM sums WHERE (28 * events - total) ** 2 > 9 * greatest(784, 28 * squares - total * total)
"""
