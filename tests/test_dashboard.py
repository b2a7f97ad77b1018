"""Staging, marts and data tests against their SQL statements."""

from __future__ import annotations

import pytest

from changefeed.plans import dashboard
from tests.helpers import assert_same_rows

CASES = [
    ("build_staging", dashboard.build_staging, dashboard.BUILD_STAGING_SQL),
    ("scan_raw_window", dashboard.scan_raw_window, dashboard.SCAN_RAW_WINDOW_SQL),
    ("breakdown_by_wiki", dashboard.breakdown_by_wiki, dashboard.BREAKDOWN_BY_WIKI_SQL),
    ("dashboard_daily_counts", dashboard.dashboard_daily_counts, dashboard.DASHBOARD_DAILY_COUNTS_SQL),
    ("dist_bot_vs_human", dashboard.dist_bot_vs_human, dashboard.DIST_BOT_VS_HUMAN_SQL),
    ("dist_by_namespace", dashboard.dist_by_namespace, dashboard.DIST_BY_NAMESPACE_SQL),
    ("dist_by_type", dashboard.dist_by_type, dashboard.DIST_BY_TYPE_SQL),
    ("kpi_overview", dashboard.kpi_overview, dashboard.KPI_OVERVIEW_SQL),
    ("kpi_today", dashboard.kpi_today, dashboard.KPI_TODAY_SQL),
    ("top_pages_by_edits", dashboard.top_pages_by_edits, dashboard.TOP_PAGES_BY_EDITS_SQL),
    ("ts_bot_vs_human_daily", dashboard.ts_bot_vs_human_daily, dashboard.TS_BOT_VS_HUMAN_DAILY_SQL),
    ("ts_events_daily", dashboard.ts_events_daily, dashboard.TS_EVENTS_DAILY_SQL),
    ("ts_events_hourly", dashboard.ts_events_hourly, dashboard.TS_EVENTS_HOURLY_SQL),
    ("dashboard_data_tests", dashboard.dashboard_data_tests, dashboard.DASHBOARD_DATA_TESTS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_job_matches_sql(spark, request, which, name, job, sql):
    tables_dir = request.getfixturevalue(which)
    assert_same_rows(job(spark, tables_dir), tables_dir, sql)


def test_top_pages_order_is_total(spark, odd_dir):
    rows = dashboard.top_pages_by_edits(spark, odd_dir).collect()
    keys = [(-r.edits, r.title is None, r.title or "") for r in rows]
    assert keys == sorted(keys)
    assert len(rows) <= 10


def test_breakdown_order(spark, small_dir):
    rows = dashboard.breakdown_by_wiki(spark, small_dir).collect()
    keys = [(r.wiki is None, r.wiki or "", -r.events_total) for r in rows]
    assert keys == sorted(keys)


def test_scan_without_bound_is_refused(spark, small_dir):
    from changefeed.sources.warehouse import UnboundedScanError

    with pytest.raises(UnboundedScanError):
        dashboard.scan_raw_window(spark, small_dir, since=None)


def test_refresh_writes_staging_and_registers_views(spark, small_dir, workdir):
    report = dashboard.refresh_dashboard(spark, small_dir, staging_path=f"{workdir}/stg")
    assert report.count() == 23
    assert spark.table("kpi_overview").count() == 1
    stg = spark.read.parquet(f"{workdir}/stg")
    assert "event_date" in stg.columns
    assert_same_rows(report, small_dir, dashboard.DASHBOARD_DATA_TESTS_SQL)
