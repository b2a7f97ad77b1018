"""No row, file or check is lost or doubled by loads, rebuilds and reports; all rows here are made up for the tests."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest

from changefeed.operators import quality
from changefeed.sources.warehouse import scan_raw

EVENT = "event_ts timestamp, wiki string, type string, user_name string, bot boolean, title string, namespace_id int"


def _events(spark, *minutes, hour=5):
    return spark.createDataFrame(
        [(dt.datetime(2026, 2, 2, hour, m), "w", "edit", f"u{m}", False, f"t{m}", 0) for m in minutes], EVENT)


def _ready(spark, *markers):
    return spark.createDataFrame([(p, g, f"gs://b/{p}*") for p, g in markers],
                                 "prefix string, generation string, folder_uri string")


def _users(spark, raw):
    return Counter(r.user_name for r in scan_raw(spark, raw, since="1970-01-01").collect())


def test_a_table_with_only_unique_checks_reports_them(spark):
    table = spark.createDataFrame([(1, 1), (1, 2), (2, 2)], "a int, b int")
    report = quality.run_checks({"t": table}, {}, {"t": ["a", "b"]}).collect()
    assert {(r.column_name, r.failures, r.passed) for r in report} == {("a", 1, False), ("b", 1, False)}
