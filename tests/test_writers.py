"""Writers that replace partitions: lake backfill and raw-table day rebuild."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from pyspark.sql import functions as F

from changefeed.plans import lake
from changefeed.sources.warehouse import read_staging, scan_raw, write_raw_table


def test_rebuild_replaces_only_days_in_range(spark, mid_dir, workdir):
    """Days with rebuilt rows are replaced whole; days outside the range, or without rows, are kept."""
    raw_path = f"{workdir}/raw"
    outside = spark.createDataFrame(
        [(dt.datetime(2026, 1, 20, 5), "w", "edit", "u", False, "t", 0)],
        "event_ts timestamp, wiki string, type string, user_name string, bot boolean, title string, "
        "namespace_id long")
    inside_old = outside.withColumn("event_ts", F.lit(dt.datetime(2026, 2, 3, 1)))
    doubled = spark.read.parquet(f"{mid_dir}/lake_rows.parquet").where("event_ts >= '2026-02-01'").select(
        "event_ts", "wiki", "type", "user_name", "bot", "title", F.col("namespace_id").cast("bigint"))
    write_raw_table(outside.unionByName(inside_old).unionByName(doubled).unionByName(doubled), raw_path)
    rows = lake.rebuild_raw_from_lake(spark, mid_dir, since="2026-02-01 00:00:00", until="2026-02-20 00:00:00",
                                      raw_path=raw_path)
    got = Counter(tuple(r) for r in scan_raw(spark, raw_path, since="2000-01-01").collect())
    rebuilt = rows.collect()
    want = Counter(tuple(r) for r in rebuilt)
    want[tuple(outside.first())] += 1
    rebuilt_days = {r.event_ts.date() for r in rebuilt}
    if dt.date(2026, 2, 3) not in rebuilt_days:
        want[tuple(inside_old.first())] += 1  # a day without replacement rows is kept
    assert got == want


def test_scan_prunes_day_partitions(spark, small_dir, workdir):
    raw_path = f"{workdir}/raw"
    write_raw_table(spark.read.parquet(f"{small_dir}/recentchanges.parquet"), raw_path)
    df = scan_raw(spark, raw_path, since="2026-02-01", until="2026-02-08")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "event_date" in plan
    want = spark.read.parquet(f"{small_dir}/recentchanges.parquet").where(
        "event_ts >= '2026-02-01' and event_ts < '2026-02-08'").count()
    assert df.count() == want


def test_staging_overwrite_drops_expired_days(spark, small_dir, workdir):
    from changefeed.plans import dashboard

    path = f"{workdir}/stg"
    dashboard.build_staging(spark, small_dir, as_of="2026-02-10 00:00:00", staging_path=path)
    later = dashboard.build_staging(spark, small_dir, as_of="2026-02-18 12:00:00", staging_path=path)
    oldest = read_staging(spark, path).agg(F.min("event_date")).first()[0]
    assert oldest >= dt.date(2026, 1, 19)
    assert later.count() == dashboard.build_staging(spark, small_dir).count()


def test_repair_double_loads_rewrites_only_its_days(spark, workdir):
    from changefeed.plans.lake import repair_double_loads

    raw_path = f"{workdir}/raw"
    schema = ("event_ts timestamp, wiki string, type string, user_name string, bot boolean, title string, "
              "namespace_id long, object_name string, load_id string")

    def load(load_id: str, day: int, name: str) -> list[tuple]:
        rows = [(dt.datetime(2026, 2, day, 5, i // 2), "w", "edit", "u", False, "t", 0) for i in range(4)]
        write_raw_table(spark.createDataFrame([(*r, name, load_id) for r in rows], schema), raw_path,
                        extra_partitions=("load_id",), extra_columns=("object_name",))
        return rows

    kept = load("a", 2, "f") + load("b", 2, "late") + load("a", 3, "g") + load("a", 9, "h") + load("b", 9, "h")
    load("b", 2, "f")
    for _ in range(2):
        repair_double_loads(spark, raw_path, "2026-02-01", "2026-02-08")
        assert Counter(map(tuple, scan_raw(spark, raw_path, since="2026-01-01").collect())) == Counter(kept)
    load("c", 2, "f")
    repair_double_loads(spark, raw_path, "2026-02-01", "2026-02-08")
    assert Counter(map(tuple, scan_raw(spark, raw_path, since="2026-01-01").collect())) == Counter(kept)
