"""Column helpers: folder rules, path parts, stripping."""

from __future__ import annotations

from pyspark.sql import functions as F

from changefeed.functions import paths


def _one(spark, value, expr):
    return spark.createDataFrame([(value,)], "v string").select(expr(F.col("v")).alias("r")).first().r


def test_ancestor_folders(spark):
    assert _one(spark, "a/b/c", paths.ancestor_folders) == ["a/", "a/b/"]
    assert _one(spark, "a/b/", paths.ancestor_folders) == ["a/", "a/b/"]
    assert _one(spark, "c", paths.ancestor_folders) == []
    assert _one(spark, "/x", paths.ancestor_folders) == ["/"]


def test_folder_and_parent(spark):
    assert _one(spark, "stream/dt=1/hour=2/part", paths.folder_of) == "stream/dt=1/hour=2/"
    assert _one(spark, "file.parquet", paths.folder_of) == "file.parquet/"
    assert _one(spark, "stream/dt=1/hour=2/pa", paths.parent_folder) == "stream/dt=1/hour=2/"
    assert _one(spark, "nofolder", paths.parent_folder) == ""


def test_object_rules(spark):
    names = ["part-1", "part-1.parquet", "stream/", "x/_SUCCESS", "x/_metadata", "x/_common_metadata", ".hidden",
             "x/.part-0.inprogress"]
    df = spark.createDataFrame([(n,) for n in names], "name string")
    data = {r.name for r in df.where(paths.is_data_object(F.col("name"))).collect()}
    assert data == {"part-1", "part-1.parquet", ".hidden", "x/.part-0.inprogress"}


def test_parse_instant_normalizes_to_utc():
    import datetime as dt

    from changefeed.functions.timecols import parse_instant

    assert parse_instant("2026-02-18T12:00:00Z") == dt.datetime(2026, 2, 18, 12)
    assert parse_instant("2026-02-18 01:30:00+02:00") == dt.datetime(2026, 2, 17, 23, 30)
    assert parse_instant("2026-02-01") == dt.datetime(2026, 2, 1)
    aware = dt.datetime(2026, 2, 18, 12, tzinfo=dt.timezone(dt.timedelta(hours=-5)))
    assert parse_instant(aware) == dt.datetime(2026, 2, 18, 17)
