"""Named tables stored as Parquet under one folder.

A tables folder holds one Parquet dataset per table, ``<dir>/<name>.parquet``
(a file or a folder of files). Jobs take the folder as an argument.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from changefeed.session import apply_required_conf

# The tables this project reads, in pipeline order.
PIPELINE_TABLES = (
    "feed_lines",
    "change_messages",
    "lake_objects",
    "lake_rows",
    "object_notices",
    "folder_polls",
    "recentchanges",
    "loaded_rows",
)


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Batch scan of one named table; filters and projections push down."""
    apply_required_conf(spark)
    return spark.read.parquet(table_path(tables_dir, name))


def read_table_stream(spark: SparkSession, tables_dir: str, name: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming scan of one named table; files added to a table folder are picked up as they land.

    A table stored as a single file is streamed from its folder with a file
    name filter, since a stream source reads folders.
    """
    apply_required_conf(spark)
    path = table_path(tables_dir, name)
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if "://" not in path and os.path.isfile(path):
        return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))
    return reader.parquet(path)
