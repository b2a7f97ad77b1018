"""Dashboard jobs: staging, the eleven marts, and the declared data tests.

Each report job reads the raw table ``recentchanges`` from a tables folder,
scans it with a required lower time bound, stages the 30-day window and
aggregates it. The ``*_SQL`` constants state the same results in plain SQL
over the named tables; the test suite compares the jobs with them.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changefeed.functions.timecols import parse_instant, to_utc_literal
from changefeed.operators import marts, quality
from changefeed.operators.staging import STAGING_DAYS, stage_events, window_start
from changefeed.session import scratch_path
from changefeed.plans.defaults import DEFAULT_AS_OF, DEFAULT_SINCE, DEFAULT_UNTIL
from changefeed.sources.tables import table_path
from changefeed.sources.warehouse import materialize_staging, read_staging, scan_raw

RAW_TABLE = "recentchanges"


def staged(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, days: int = STAGING_DAYS) -> DataFrame:
    """The staging window at ``as_of``, read through the bounded raw scan."""
    raw = scan_raw(spark, table_path(tables_dir, RAW_TABLE), since=window_start(as_of, days))
    return stage_events(raw, as_of, days)


def build_staging(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF,
                  staging_path: str | None = None) -> DataFrame:
    """Rebuild the 30-day staging table; with ``staging_path`` it is also written there.

    The written table is partitioned by ``event_date`` and clustered by wiki,
    event type and namespace; the overwrite replaces the whole table.
    """
    stg = staged(spark, tables_dir, as_of)
    if staging_path is None:
        return stg
    materialize_staging(stg, staging_path)
    return read_staging(spark, staging_path)


def scan_raw_window(spark: SparkSession, tables_dir: str, since=DEFAULT_SINCE, until=DEFAULT_UNTIL) -> DataFrame:
    """The raw rows with ``since <= event_ts < until``; a call without ``since`` is refused."""
    return scan_raw(spark, table_path(tables_dir, RAW_TABLE), since=since, until=until)


def breakdown_by_wiki(spark, tables_dir, as_of=DEFAULT_AS_OF):
    """Daily events, bot and human counts and bot share per wiki and event type."""
    return marts.breakdown_by_wiki(staged(spark, tables_dir, as_of))


def dashboard_daily_counts(spark, tables_dir, as_of=DEFAULT_AS_OF):
    """Events per day, by bots and by humans, for the last 30 days before as_of's day."""
    return marts.dashboard_daily_counts(staged(spark, tables_dir, as_of), as_of)


def dist_bot_vs_human(spark, tables_dir, as_of=DEFAULT_AS_OF):
    """Staged events split between bots and humans (a null bot flag counts as human)."""
    return marts.dist_bot_vs_human(staged(spark, tables_dir, as_of))


def dist_by_namespace(spark, tables_dir, as_of=DEFAULT_AS_OF):
    """Staged events per namespace, null namespace as its own group."""
    return marts.dist_by_namespace(staged(spark, tables_dir, as_of))


def dist_by_type(spark, tables_dir, as_of=DEFAULT_AS_OF):
    """Staged events per event type, compared exactly."""
    return marts.dist_by_type(staged(spark, tables_dir, as_of))


def kpi_overview(spark, tables_dir, as_of=DEFAULT_AS_OF):
    """One row: events, edits, bot share, exact distinct users and pages in the window."""
    return marts.kpi_overview(staged(spark, tables_dir, as_of), as_of)


def approx_kpi_overview(spark, tables_dir, as_of=DEFAULT_AS_OF):
    """One row like kpi_overview with estimated distinct users and pages."""
    return marts.approx_kpi_overview(staged(spark, tables_dir, as_of), as_of)


def kpi_today(spark, tables_dir, as_of=DEFAULT_AS_OF):
    """One row for the UTC day of as_of: events, edits, article edits, bot share."""
    day = parse_instant(as_of).replace(hour=0, minute=0, second=0, microsecond=0)
    raw = scan_raw(spark, table_path(tables_dir, RAW_TABLE), since=day, until=day + timedelta(days=1))
    return marts.kpi_today(stage_events(raw, as_of), as_of)


def top_pages_by_edits(spark, tables_dir, as_of=DEFAULT_AS_OF):
    """The ten most edited titles across all wikis."""
    return marts.top_pages_by_edits(staged(spark, tables_dir, as_of))


def ts_bot_vs_human_daily(spark, tables_dir, as_of=DEFAULT_AS_OF):
    """Daily bot events and human events."""
    return marts.ts_bot_vs_human_daily(staged(spark, tables_dir, as_of))


def ts_events_daily(spark, tables_dir, as_of=DEFAULT_AS_OF):
    """Daily staged event counts."""
    return marts.ts_events_daily(staged(spark, tables_dir, as_of))


def ts_events_hourly(spark, tables_dir, as_of=DEFAULT_AS_OF):
    """Hourly staged event counts, keyed by the hour's start instant."""
    return marts.ts_events_hourly(staged(spark, tables_dir, as_of))


# The declared checks: not-null columns and unique columns per table.
DECLARED_NOT_NULL = {
    "recentchanges": ["event_ts"],
    "stg_recentchange": ["event_ts", "event_date"],
    "dashboard_daily_counts": ["event_date"],
    "dist_by_type": ["event_type", "events_total"],
    "dist_bot_vs_human": ["actor_type", "events_total"],
    "dist_by_namespace": ["namespace_id", "events_total"],
    "ts_events_daily": ["event_date", "events_total"],
    "ts_events_hourly": ["event_hour", "events_total"],
    "ts_bot_vs_human_daily": ["event_date", "bot_events", "human_events"],
    "top_pages_by_edits": ["title", "edits"],
}
DECLARED_UNIQUE = {
    "dashboard_daily_counts": ["event_date"],
    "ts_events_daily": ["event_date"],
    "ts_events_hourly": ["event_hour"],
    "ts_bot_vs_human_daily": ["event_date"],
}


def data_tests(raw: DataFrame, stg: DataFrame, mart_frames: dict[str, DataFrame], as_of,
               days: int = STAGING_DAYS) -> DataFrame:
    """Failure counts of the declared checks over the raw table, staging and marts."""
    tables = {"recentchanges": raw, "stg_recentchange": stg, **mart_frames}
    scopes = {"recentchanges": F.col("event_ts") >= to_utc_literal(window_start(as_of, days))}
    return quality.run_checks(tables, DECLARED_NOT_NULL, DECLARED_UNIQUE, scopes)


def _staged_table(spark: SparkSession, tables_dir: str, as_of, staging_path: str | None):
    """The raw window and the staging table written once, then read back for the marts.

    Staging is written to ``staging_path`` or to a new folder under the
    session's shared checkpoint root; every mart and check then reads the
    day-partitioned, clustered staging table instead of re-scanning raw.
    """
    raw = scan_raw(spark, table_path(tables_dir, RAW_TABLE), since=window_start(as_of))
    staging_path = staging_path or scratch_path(spark, "stg_recentchange")
    materialize_staging(stage_events(raw, as_of), staging_path)
    return raw, read_staging(spark, staging_path)


def dashboard_data_tests(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Run the 23 declared checks at ``as_of`` and report each check's failing count.

    Every mart reads the raw table through the bounded scan, which prunes day
    partitions and reads only the mart's columns; that costs about what
    reading a written staging table would, without writing one first.
    """
    raw = scan_raw(spark, table_path(tables_dir, RAW_TABLE), since=window_start(as_of))
    stg = stage_events(raw, as_of)
    return data_tests(raw, stg, marts.all_marts(stg, as_of), as_of)


def refresh_dashboard(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF,
                      staging_path: str | None = None) -> DataFrame:
    """One scheduled refresh: rebuild staging, expose the marts as views, run the checks.

    The raw table is scanned once to write staging; the marts are registered
    as temporary views under their names, plus ``stg_recentchange``, and read
    the written table. Returns the data-test report.
    """
    raw, stg = _staged_table(spark, tables_dir, as_of, staging_path)
    return data_tests(raw, stg, register_marts(stg, as_of), as_of)


def register_marts(stg: DataFrame, as_of) -> dict[str, DataFrame]:
    """Register staging and all eleven marts as temporary views for SQL users."""
    stg.createOrReplaceTempView("stg_recentchange")
    frames = marts.all_marts(stg, as_of)
    for name, df in frames.items():
        df.createOrReplaceTempView(name)
    return frames


# ---------------------------------------------------------------------------
# The same results in plain SQL over the named tables (DuckDB dialect), at the
# default reporting instant.

STAGING_SQL = """
SELECT event_ts AT TIME ZONE 'UTC' AS event_ts,
       CAST(event_ts AT TIME ZONE 'UTC' AS DATE) AS event_date,
       date_trunc('hour', event_ts AT TIME ZONE 'UTC') AS event_hour,
       wiki, type AS event_type, user_name, bot AS is_bot, title,
       CAST(namespace_id AS BIGINT) AS namespace_id
FROM recentchanges
WHERE event_ts AT TIME ZONE 'UTC' >= TIMESTAMP '2026-02-18 12:00:00' - INTERVAL 30 DAY
"""

_WITH_STG = "WITH stg AS (" + STAGING_SQL + ")\n"

BREAKDOWN_BY_WIKI_SQL = _WITH_STG + """
SELECT wiki, event_type, event_date,
       count(*) AS events_total,
       count(*) FILTER (WHERE is_bot = true) AS bot_events,
       count(*) FILTER (WHERE is_bot = false) AS human_events,
       CAST(count(*) FILTER (WHERE is_bot = true) AS DOUBLE) / count(*) AS bot_share
FROM stg GROUP BY wiki, event_type, event_date
ORDER BY wiki NULLS LAST, events_total DESC
"""

DASHBOARD_DAILY_COUNTS_SQL = _WITH_STG + """
SELECT event_date, count(*) AS events_total,
       count(*) FILTER (WHERE is_bot = true) AS events_by_bots,
       count(*) FILTER (WHERE is_bot = false) AS events_by_humans
FROM stg
WHERE event_date >= CAST(TIMESTAMP '2026-02-18 12:00:00' AS DATE) - 30
GROUP BY event_date ORDER BY event_date
"""

DIST_BOT_VS_HUMAN_SQL = _WITH_STG + """
SELECT CASE WHEN is_bot = true THEN 'bot' ELSE 'human' END AS actor_type, count(*) AS events_total
FROM stg GROUP BY 1 ORDER BY events_total DESC
"""

DIST_BY_NAMESPACE_SQL = _WITH_STG + """
SELECT namespace_id, count(*) AS events_total FROM stg GROUP BY namespace_id ORDER BY events_total DESC
"""

DIST_BY_TYPE_SQL = _WITH_STG + """
SELECT event_type, count(*) AS events_total FROM stg GROUP BY event_type ORDER BY events_total DESC
"""

KPI_OVERVIEW_SQL = _WITH_STG + """
SELECT TIMESTAMP '2026-02-18 12:00:00' AS computed_at,
       count(*) AS total_events,
       count(*) FILTER (WHERE event_type = 'edit') AS total_edits,
       CAST(count(*) FILTER (WHERE is_bot = true) AS DOUBLE) / nullif(count(*), 0) AS bot_share,
       count(DISTINCT user_name) AS unique_users,
       count(DISTINCT title) AS unique_pages
FROM stg
"""

KPI_TODAY_SQL = _WITH_STG + """
SELECT CAST(TIMESTAMP '2026-02-18 12:00:00' AS DATE) AS day,
       count(*) AS events_today,
       count(*) FILTER (WHERE event_type = 'edit') AS edits_today,
       count(*) FILTER (WHERE event_type = 'edit' AND namespace_id = 0) AS article_edits_today,
       CAST(count(*) FILTER (WHERE is_bot = true) AS DOUBLE) / nullif(count(*), 0) AS bot_share_today
FROM stg WHERE event_date = CAST(TIMESTAMP '2026-02-18 12:00:00' AS DATE)
"""

TOP_PAGES_BY_EDITS_SQL = _WITH_STG + """
SELECT title, count(*) AS edits FROM stg WHERE event_type = 'edit'
GROUP BY title ORDER BY edits DESC, title ASC NULLS LAST LIMIT 10
"""

TS_BOT_VS_HUMAN_DAILY_SQL = _WITH_STG + """
SELECT event_date,
       count(*) FILTER (WHERE is_bot = true) AS bot_events,
       count(*) FILTER (WHERE is_bot = false) AS human_events
FROM stg GROUP BY event_date ORDER BY event_date
"""

TS_EVENTS_DAILY_SQL = _WITH_STG + """
SELECT event_date, count(*) AS events_total FROM stg GROUP BY event_date ORDER BY event_date
"""

TS_EVENTS_HOURLY_SQL = _WITH_STG + """
SELECT event_hour, count(*) AS events_total FROM stg GROUP BY event_hour ORDER BY event_hour
"""

BUILD_STAGING_SQL = STAGING_SQL

SCAN_RAW_WINDOW_SQL = """
SELECT event_ts AT TIME ZONE 'UTC' AS event_ts, wiki, type, user_name, bot, title,
       CAST(namespace_id AS BIGINT) AS namespace_id
FROM recentchanges
WHERE event_ts AT TIME ZONE 'UTC' >= TIMESTAMP '2026-02-01 00:00:00'
  AND event_ts AT TIME ZONE 'UTC' < TIMESTAMP '2026-02-08 00:00:00'
"""

DASHBOARD_DATA_TESTS_SQL = _WITH_STG + """,
daily AS (SELECT event_date, count(*) AS events_total FROM stg
          WHERE event_date >= CAST(TIMESTAMP '2026-02-18 12:00:00' AS DATE) - 30 GROUP BY event_date),
by_type AS (SELECT event_type, count(*) AS events_total FROM stg GROUP BY event_type),
bvh AS (SELECT CASE WHEN is_bot = true THEN 'bot' ELSE 'human' END AS actor_type, count(*) AS events_total
        FROM stg GROUP BY 1),
by_ns AS (SELECT namespace_id, count(*) AS events_total FROM stg GROUP BY namespace_id),
ts_daily AS (SELECT event_date, count(*) AS events_total FROM stg GROUP BY event_date),
ts_hourly AS (SELECT event_hour, count(*) AS events_total FROM stg GROUP BY event_hour),
ts_bvh AS (SELECT event_date, count(*) FILTER (WHERE is_bot = true) AS bot_events,
                  count(*) FILTER (WHERE is_bot = false) AS human_events FROM stg GROUP BY event_date),
top_pages AS (SELECT title, count(*) AS edits FROM stg WHERE event_type = 'edit'
              GROUP BY title ORDER BY edits DESC, title ASC NULLS LAST LIMIT 10),
checks AS (
  SELECT 'recentchanges' AS table_name, 'event_ts' AS column_name, 'not_null' AS test,
         (SELECT count(*) FROM recentchanges WHERE event_ts IS NULL) AS failures
  UNION ALL SELECT 'stg_recentchange', 'event_ts', 'not_null', (SELECT count(*) FROM stg WHERE event_ts IS NULL)
  UNION ALL SELECT 'stg_recentchange', 'event_date', 'not_null', (SELECT count(*) FROM stg WHERE event_date IS NULL)
  UNION ALL SELECT 'dashboard_daily_counts', 'event_date', 'not_null', (SELECT count(*) FROM daily WHERE event_date IS NULL)
  UNION ALL SELECT 'dist_by_type', 'event_type', 'not_null', (SELECT count(*) FROM by_type WHERE event_type IS NULL)
  UNION ALL SELECT 'dist_by_type', 'events_total', 'not_null', (SELECT count(*) FROM by_type WHERE events_total IS NULL)
  UNION ALL SELECT 'dist_bot_vs_human', 'actor_type', 'not_null', (SELECT count(*) FROM bvh WHERE actor_type IS NULL)
  UNION ALL SELECT 'dist_bot_vs_human', 'events_total', 'not_null', (SELECT count(*) FROM bvh WHERE events_total IS NULL)
  UNION ALL SELECT 'dist_by_namespace', 'namespace_id', 'not_null', (SELECT count(*) FROM by_ns WHERE namespace_id IS NULL)
  UNION ALL SELECT 'dist_by_namespace', 'events_total', 'not_null', (SELECT count(*) FROM by_ns WHERE events_total IS NULL)
  UNION ALL SELECT 'ts_events_daily', 'event_date', 'not_null', (SELECT count(*) FROM ts_daily WHERE event_date IS NULL)
  UNION ALL SELECT 'ts_events_daily', 'events_total', 'not_null', (SELECT count(*) FROM ts_daily WHERE events_total IS NULL)
  UNION ALL SELECT 'ts_events_hourly', 'event_hour', 'not_null', (SELECT count(*) FROM ts_hourly WHERE event_hour IS NULL)
  UNION ALL SELECT 'ts_events_hourly', 'events_total', 'not_null', (SELECT count(*) FROM ts_hourly WHERE events_total IS NULL)
  UNION ALL SELECT 'ts_bot_vs_human_daily', 'event_date', 'not_null', (SELECT count(*) FROM ts_bvh WHERE event_date IS NULL)
  UNION ALL SELECT 'ts_bot_vs_human_daily', 'bot_events', 'not_null', (SELECT count(*) FROM ts_bvh WHERE bot_events IS NULL)
  UNION ALL SELECT 'ts_bot_vs_human_daily', 'human_events', 'not_null', (SELECT count(*) FROM ts_bvh WHERE human_events IS NULL)
  UNION ALL SELECT 'top_pages_by_edits', 'title', 'not_null', (SELECT count(*) FROM top_pages WHERE title IS NULL)
  UNION ALL SELECT 'top_pages_by_edits', 'edits', 'not_null', (SELECT count(*) FROM top_pages WHERE edits IS NULL)
  UNION ALL SELECT 'dashboard_daily_counts', 'event_date', 'unique',
      (SELECT count(*) FROM (SELECT event_date FROM daily WHERE event_date IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'ts_events_daily', 'event_date', 'unique',
      (SELECT count(*) FROM (SELECT event_date FROM ts_daily WHERE event_date IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'ts_events_hourly', 'event_hour', 'unique',
      (SELECT count(*) FROM (SELECT event_hour FROM ts_hourly WHERE event_hour IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'ts_bot_vs_human_daily', 'event_date', 'unique',
      (SELECT count(*) FROM (SELECT event_date FROM ts_bvh WHERE event_date IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
)
SELECT table_name, column_name, test, CAST(failures AS BIGINT) AS failures, failures = 0 AS passed FROM checks
"""
