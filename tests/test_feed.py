"""Feed lines: payload extraction against the row-by-row rule, and resume cursors."""

from __future__ import annotations

import json

import pytest
from changefeed.plans import feed as feed_jobs
from changefeed.sources.tables import read_table
from tests import brute
from tests.helpers import assert_same_rows


@pytest.mark.parametrize("which", ["small_dir", "mid_dir", "odd_dir"])
def test_payloads_match_rule(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    lines = read_table(spark, tables_dir, "feed_lines").collect()
    want = {}
    for r in lines:
        v = brute.feed_payload(r.line)
        if v is not None:
            want[(r.stream_id, r.line_no)] = v
    got = feed_jobs.capture_feed_to_topic(spark, tables_dir).collect()
    assert {(r.stream_id, r.line_no): json.loads(r.value) for r in got} == want
    assert len(got) == len(want)


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_cursors_match_sql(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    assert_same_rows(feed_jobs.feed_resume_cursors(spark, tables_dir), tables_dir, feed_jobs.FEED_RESUME_CURSORS_SQL)


# Made-up captured lines, one connection.
LINES = [
    ("", None), ("id: 12345", None), ("id: ", None), ('data: {"a": 1, "b": "two"}', {"a": 1, "b": "two"}),
    ("data: ", None), ("data: not valid json {]", None), ("data: {}", None), ("event: message", None),
    ("data: []", None), ("data: 0", None), ("data: false", None), ("data: [1]", [1]), (":ok", None),
    ("retry: 2000", None), ('\tdata:\t{"x": 2}\r', {"x": 2}), ('data: {"k": 1, "k": 2}', {"k": 2}),
    ('data: "s"', "s"), ('data: ""', None), ("data: null", None), ('data: {"id": "inner"}', {"id": "inner"}),
]
