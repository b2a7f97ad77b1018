"""Curation of topic messages: Spark job against the row-by-row rules, plus edge cases."""

from __future__ import annotations

import datetime as dt
import json
from collections import Counter

import pytest
from changefeed.plans import topic
from changefeed.schemas import LAKE_COLUMNS
from changefeed.sources.tables import read_table
from tests import brute


def _as_key(row):
    # Non-string wiki/type values are compared as parsed JSON, not as text.
    out = []
    for i, v in enumerate(row):
        if i in (1, 2) and isinstance(v, str):
            try:
                parsed = json.loads(v)
                if not isinstance(parsed, str):
                    v = ("json", json.dumps(parsed, sort_keys=True))
            except ValueError:
                pass
        out.append(v)
    return tuple(out)


def _expected(spark, tables_dir):
    msgs = read_table(spark, tables_dir, "change_messages").select("offset", "value").collect()
    rows, reasons = Counter(), {}
    for m in msgs:
        reason, row = brute.curate_message(m.value)
        if reason:
            reasons[m.offset] = reason
        else:
            rows[_as_key(row)] += 1
    return rows, reasons


@pytest.mark.parametrize("which", ["small_dir", "mid_dir", "odd_dir"])
def test_curation_matches_rules(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    want_rows, want_reasons = _expected(spark, tables_dir)
    got = topic.curate_topic_to_lake(spark, tables_dir)
    assert got.columns == LAKE_COLUMNS
    got_rows = Counter(_as_key(tuple(r)) for r in got.collect())
    assert got_rows == want_rows
    rejected = topic.quarantine_rejected_messages(spark, tables_dir).collect()
    assert {r.offset: r.reason for r in rejected} == want_reasons
    total = read_table(spark, tables_dir, "change_messages").count()
    assert sum(got_rows.values()) + len(rejected) == total


# Made-up payloads covering each coercion rule.
EDGE_CASES = [
    ('{"namespace": 14, "title": "Category:Lighthouses", "bot": true, "user": "Pharos-Bot", "type": "categorize",'
     ' "wiki": "lampwiki", "timestamp": 1770336765}',
     None, (dt.datetime(2026, 2, 6, 0, 12, 45), "lampwiki", "categorize", "Pharos-Bot", True, "Category:Lighthouses", 14,
            "2026-02-06", "00")),
    ('{"timestamp": 1770335999, "wiki": "w", "type": "t"}', None, "2026-02-05/23"),
    ('{"timestamp": -1, "wiki": "w", "type": "t"}', None, "1969-12-31/23"),
    ('{"timestamp": "12", "wiki": "w", "type": "t"}', None, 12),
    ('{"timestamp": 1.9, "wiki": "w", "type": "t"}', None, 1),
    ('{"timestamp": -1.9, "wiki": "w", "type": "t"}', None, -1),
    ('{"timestamp": true, "wiki": "w", "type": "t"}', None, 1),
    ('{"timestamp": "1.9", "wiki": "w", "type": "t"}', "bad_timestamp", None),
    ('{"timestamp": "soon", "wiki": "w", "type": "t"}', "bad_timestamp", None),
    ('{"timestamp": 1e18, "wiki": "w", "type": "t"}', "bad_timestamp", None),
    ('{"timestamp": [1], "wiki": "w", "type": "t"}', "bad_timestamp", None),
    ('{"wiki": lampwiki', "not_json", None),
    ('{"timestamp": 1, "wiki": "w", "type": "t"} trailing', "not_json", None),
    ("{'timestamp': 1, 'wiki': 'w', 'type': 't'}", "not_json", None),
    ('{"timestamp": NaN, "wiki": "w", "type": "t"}', "not_json", None),
    (None, "not_json", None),
    ('[1]', "not_object", None),
    ('42', "not_object", None),
    ('{"wiki": "w", "type": "t"}', "missing_field", None),
    ('{"timestamp": 1, "wiki": null, "type": "t"}', "missing_field", None),
    ('{"timestamp": 1, "wiki": "", "type": ""}', None, ("", "")),
    ('{"timestamp": 1, "wiki": "a", "wiki": "b", "type": "t"}', None, ("b", "t")),
]


BOT_CASES = [
    ("absent", None, False), ("null", "null", False), ("0", "0", False), ("empty", '""', False),
    ("list", "[]", False), ("obj", "{}", False), ("false", "false", False), ("zero-float", "0.0", False),
    ("1", "1", True), ("text-false", '"false"', True), ("list-0", "[0]", True), ("true", "true", True),
]


def test_markers_and_late_arrivals(spark, small_dir):
    curated = topic.curate_topic_to_lake(spark, small_dir)
    want = Counter((r.dt, r.hour) for r in curated.collect())
    got = {(r.dt, r.hour): (r.marker_object, r.rows) for r in topic.announce_lake_partitions(spark, small_dir).collect()}
    assert {k: v[1] for k, v in got.items()} == dict(want)
    assert all(v[0] == f"stream/dt={k[0]}/hour={k[1]}/_SUCCESS" for k, v in got.items())
    late = topic.late_arrivals_by_hour(spark, small_dir).collect()
    assert sum(r.events for r in late) == curated.count()
    assert all(0 <= r.late_events <= r.events for r in late)
