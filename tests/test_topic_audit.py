"""Lost events and the schema catalogue against row-by-row statements of their rules."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

from tests.brute import load_json

from changefeed.operators.topic_audit import SLICE_BITS, capture_gaps, event_schema
from changefeed.plans import topic
from changefeed.sources.tables import read_table


def _objects(messages):
    for m in messages:
        try:
            event = load_json(m.value)
        except (TypeError, ValueError):
            continue
        if isinstance(event, dict):
            yield m.broker_ts, event


def _gaps(messages):
    seen = defaultdict(dict)
    whole = lambda v: type(v) is int and -2**63 <= v < 2**63
    for at, event in _objects(messages):
        meta = event.get("meta")
        if isinstance(meta, dict) and isinstance(meta.get("topic"), str) and whole(meta.get("partition")) and whole(meta.get("offset")):
            numbers = seen[meta["topic"], meta["partition"]]
            numbers[meta["offset"]] = min(at, numbers.get(meta["offset"], at))
    return {(*source, a + 1, b - 1, b - a - 1 if b - a <= 2**63 else None, numbers[a], numbers[b])
            for source, numbers in seen.items() for a, b in zip(sorted(numbers), sorted(numbers)[1:]) if b > a + 1}


def _schema(messages):
    kinds = {str: "string", bool: "boolean", type(None): "null", dict: "object", list: "array"}
    times = defaultdict(list)

    def fields(value, path):
        below = [(f"{path}.{k}" if path is not None else k, v) for k, v in value.items()] if isinstance(value, dict) else [
            (f"{path}[]", v) for v in value] if isinstance(value, list) else []
        for name, v in below:
            yield name, kinds.get(type(v), "number")
            yield from fields(v, name)

    for at, event in _objects(messages):
        for field in set(fields(event, None)):
            times[field].append(at)
    return {(*field, len(t), min(t), max(t)) for field, t in times.items()}


def test_jobs_match_the_rules_row_by_row(spark, mid_dir, odd_dir):
    for folder in (mid_dir, odd_dir):
        messages = read_table(spark, folder, "change_messages").collect()
        gaps = topic.find_capture_gaps(spark, folder).collect()
        assert gaps and len(gaps) == len(_gaps(messages)) and {tuple(r) for r in gaps} == _gaps(messages)
        schema = topic.track_event_schema(spark, folder).collect()
        assert len(schema) == len(_schema(messages)) and {tuple(r) for r in schema} == _schema(messages)


def _messages(spark, values):
    start = dt.datetime(2026, 2, 1)
    return spark.createDataFrame([(start + dt.timedelta(minutes=i), v) for i, v in enumerate(values)],
                                 "broker_ts timestamp, value string")


def test_gaps_across_slices_and_odd_positions(spark):
    # Made-up source positions: far apart, negative, repeated, beyond 64 bits, and of other types.
    step = 1 << SLICE_BITS
    numbers = [5, 3, 5, step - 1, step, step + 2, 9 * step, -4, 2**63, "7", 8.0, True, None, -2**63, 2**63 - 1]
    values = ['{"meta": {"topic": "t", "partition": %d, "offset": %s}}' % (p, str(n).lower() if n != "7" else '"7"')
              for p in (0, 1) for n in numbers if n is not None]
    values += ['{"meta": {"topic": "t", "partition": 0, "offset": 1, "offset": 4}}', '{"meta": []}', "[1]", None, "{} {}",
               '{"meta": {"topic": null, "partition": 0, "offset": 1}}', '{"meta": {"topic": "u", "partition": 0, "offset": 1}}',
               '{"meta": {"topic": "far", "partition": 0, "offset": -9223372036854775808}}',
               '{"meta": {"topic": "far", "partition": 0, "offset": 9223372036854775807}}']
    messages = _messages(spark, values)
    assert {tuple(r) for r in capture_gaps(messages).collect()} == _gaps(messages.collect())
    assert capture_gaps(messages.limit(0)).count() == 0


def test_schema_of_nested_and_repeated_fields(spark):
    # Made-up events with lists in lists, keys that look like paths, empty keys and brackets within text.
    values = ['{"a": [[1, "x"], [], [{"b": null}]], "a.b": 1}', '{"a": {"b": 2}, "": {"": true}}', '{"c": 1, "c": {"d": [{}]}}',
              '{"t": "[[{{", "T": 1.5, "\\u0074": 3}', "{}", "[]", "7", None, '{"a": 1} 2', '{"a": {"b": 1, "b": "x"}}']
    messages = _messages(spark, values)
    assert {tuple(r) for r in event_schema(messages).collect()} == _schema(messages.collect())
