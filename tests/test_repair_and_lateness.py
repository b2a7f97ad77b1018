"""Double-load repair on built tables, and late arrivals against the row-by-row rules."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from changefeed.operators import raw_repair
from changefeed.plans import topic
from changefeed.sources.tables import read_table
from tests import brute

LOADED_SCHEMA = ("load_id long, object_name string, event_ts timestamp, wiki string, type string, user_name string, "
                 "bot boolean, title string, namespace_id long")


def _file_rows(load: int, name: str, minutes: list[int]):
    return [(load, name, dt.datetime(2026, 2, 1, 1, m), "w", "edit", "u", False, "t", 0) for m in minutes]


def test_remove_double_loads(spark):
    first = _file_rows(3, "a", [1, 1, 2])            # two edits that look alike
    late = _file_rows(9, "late", [1])                # a late file that only the second load brought
    unnamed = _file_rows(3, None, [5]) + _file_rows(9, None, [5])
    again = _file_rows(9, "a", [1, 1, 2]) + _file_rows(11, "a", [1, 1, 2])
    loaded = spark.createDataFrame(again + first + late + unnamed, LOADED_SCHEMA)
    once = raw_repair.remove_double_loads(loaded)
    assert once.columns == loaded.columns
    assert Counter(map(tuple, once.collect())) == Counter(first + late + unnamed)
    assert Counter(map(tuple, raw_repair.remove_double_loads(once).collect())) == Counter(first + late + unnamed)


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_late_arrivals_match_rules(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    stats = defaultdict(lambda: [0, 0, None])
    for m in read_table(spark, tables_dir, "change_messages").select("value", "broker_ts").collect():
        reason, row = brute.curate_message(m.value)
        if reason:
            continue
        hour = row[0].replace(minute=0, second=0, microsecond=0)
        s = stats[hour]
        s[0] += 1
        s[1] += m.broker_ts >= hour + dt.timedelta(hours=1)
        delay = (m.broker_ts - row[0]).total_seconds()
        s[2] = delay if s[2] is None else max(s[2], delay)
    got = {r.event_hour: [r.events, r.late_events, r.max_delay_seconds]
           for r in topic.late_arrivals_by_hour(spark, tables_dir).collect()}
    assert set(got) == set(stats)
    for hour, (events, late, delay) in stats.items():
        assert got[hour][:2] == [events, late]
        assert got[hour][2] == pytest.approx(delay, abs=1e-6)


def test_a_rebuilt_day_loaded_again_can_be_repaired(spark, mid_dir, workdir):
    from changefeed.plans import lake
    from changefeed.sources.warehouse import scan_raw, write_raw_table

    raw, days = f"{workdir}/raw", ("2026-01-05", "2026-02-20")
    loaded = lake.read_table(spark, mid_dir, "loaded_rows").withColumn("load_id", F.lit("L1"))
    write = {"extra_partitions": ("load_id",), "extra_columns": ("object_name",)}
    write_raw_table(loaded, raw, **write)
    rebuilt = Counter(map(tuple, lake.rebuild_raw_from_lake(spark, mid_dir, *days, raw_path=raw).collect()))
    again = lake.read_table(spark, mid_dir, "lake_rows").where(F.col("event_ts").between(*days)).withColumn("load_id", F.lit("L2"))
    write_raw_table(again, raw, **write)
    lake.repair_double_loads(spark, raw, *days)
    stored = {r.event_date for r in again.select(F.to_date("event_ts").alias("event_date")).distinct().collect()}
    got = scan_raw(spark, raw, *days).where(F.to_date("event_ts").isin(stored))
    assert rebuilt and Counter(map(tuple, got.collect())) == rebuilt


def test_missed_files_are_loaded_once(spark, mid_dir, workdir):
    from changefeed.plans import lake
    from changefeed.sources.warehouse import scan_raw

    raw, audit = f"{workdir}/raw", f"{workdir}/audit"
    want = lake.load_missed_files(spark, mid_dir).count()
    for load_id in ("a", "a", "b"):  # the first run is repeated, the last finds nothing left
        lake.load_missed_files(spark, mid_dir, raw, audit, load_id)
        assert scan_raw(spark, raw, since="1900-01-01").count() == want > 0
    assert {(r.load_id, r.output_rows) for r in spark.read.parquet(audit).collect()} == {("a", want), ("b", 0)}
