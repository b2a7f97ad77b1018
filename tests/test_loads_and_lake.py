"""Notices, readiness, loads and lake housekeeping against their SQL statements and literal cases."""

from __future__ import annotations

import datetime as dt

import pytest

from changefeed.operators import lake_audit
from changefeed.plans import lake


def _notices(spark, rows):
    return spark.createDataFrame(
        [(i, f"m{i}", dt.datetime(2026, 1, 1, 0, 0, i), attrs) for i, attrs in enumerate(rows)],
        "arrival_seq long, message_id string, publish_time timestamp, attributes array<struct<key:string,value:string>>")


def _attrs(**kv):
    return [{"key": k, "value": v} for k, v in kv.items()]


def _polls(spark, logs):
    rows = []
    for (prefix, gen), seq in logs.items():
        for i, (c, s) in enumerate(seq, start=1):
            rows.append(("b", prefix, gen, i, dt.datetime(2026, 1, 1, 0, 0) + dt.timedelta(seconds=30 * i), c, s))
    return spark.createDataFrame(rows, "bucket string, prefix string, generation string, poll_no int, "
                                       "polled_at timestamp, file_count long, total_size long")


def test_usage_ignores_other_paths(spark):
    inv = spark.createDataFrame([("b", "stream/dt=2026-01-01/hour=00/p", 5), ("b", "stream/dt=2026-01-01/x/_SUCCESS", 0),
                                 ("b", "tmp/stream/dt=2026-01-01/p", 3), ("b", "stream/dt=bad/p", 1)],
                                "bucket string, name string, size long")
    got = [tuple(r) for r in lake_audit.usage_by_day(inv).collect()]
    assert got == [("b", "2026-01-01", 2, 1, 5)]
