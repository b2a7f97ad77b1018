"""One lake written by a stream, a backfill and a compaction in turn, and loaded in between."""

from __future__ import annotations

import datetime as dt
import json
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F
from changefeed.plans import lake as lake_jobs
from changefeed.schemas import LAKE_COLUMNS
from changefeed.sources.tables import read_table


def _rows(df, columns=LAKE_COLUMNS):
    return Counter(map(tuple, df.select(*columns).collect()))


def _ready(spark, lake, generation):
    folders = sorted(f"{d}/{h}/" for d in os.listdir(lake) if d.startswith("dt=")
                     for h in os.listdir(f"{lake}/{d}") if h.startswith("hour="))
    return spark.createDataFrame([(p, generation, f"gs://b/{p}*") for p in folders],
                                 "prefix string, generation string, folder_uri string")


def _files_read(df):
    return {name.rsplit("/", 1)[-1] for name in df.inputFiles()}


def read_schema():
    from changefeed.schemas import LAKE
    return LAKE


def test_merged_files_hold_the_rows_of_the_small_ones(spark, mid_dir, workdir):
    # The sample files cut into pieces, and some without a folder.
    piece = F.pmod(F.xxhash64("user_name", "event_ts"), F.lit(7))
    name = F.when(piece == 0, F.concat(F.lit("loose-"), F.hour("event_ts"))).otherwise(F.concat("object_name", piece))
    read_table(spark, mid_dir, "lake_rows").withColumn("object_name", name).write.parquet(f"{workdir}/lake_rows.parquet")
    rows = read_table(spark, workdir, "lake_rows")
    files = Counter(r.object_name for r in rows.select("object_name").collect())
    for max_rows in (12, 40, 10**6):
        small = {}
        for name, n in files.items():
            if n < max_rows:
                small.setdefault(name[:name.rfind("/") + 1], []).append(n)
        want = {f: (len(sizes), sum(sizes)) for f, sizes in small.items() if len(sizes) > 1}
        out = f"{workdir}/merged-{max_rows}"
        report = lake_jobs.compact_lake_hours(spark, workdir, max_rows, out).collect()
        assert want and {r.folder: (r.small_files, r.merged_rows) for r in report} == want
        assert all(1 <= r.files_after <= 1 + 2 * r.merged_rows / max_rows for r in report)
        merged = spark.read.parquet(out)
        columns = [c for c in merged.columns if c != "folder"]
        names = [name for name, n in files.items() if n < max_rows and name[:name.rfind("/") + 1] in want]
        assert _rows(merged, columns) == _rows(rows.where(F.col("object_name").isin(names)), columns)
        assert merged.groupBy(F.col("_metadata.file_path")).count().agg(F.max("count")).first()[0] <= max_rows
