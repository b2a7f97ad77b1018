"""Finding and repairing repeated loads in the raw table.

The raw table has no key, and two real edits can look identical, so a row
seen twice is not by itself an error. Double loads are told from genuine
repeats by the load and the lake file that the table records for each row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changefeed.functions.paths import is_data_object
from changefeed.functions.timecols import parse_instant, to_utc_literal
from changefeed.schemas import RAW_COLUMNS


def _raw(df: DataFrame) -> DataFrame:
    return df.select(*[F.col(c).cast("bigint").alias(c) if c == "namespace_id" else F.col(c) for c in RAW_COLUMNS])


def _raw_with_file(df: DataFrame) -> DataFrame:
    return df.select("object_name", *[F.col(c).cast("bigint").alias(c) if c == "namespace_id" else F.col(c)
                                      for c in RAW_COLUMNS])


def row_copies(raw: DataFrame) -> DataFrame:
    """Each distinct raw row with its number of occurrences (nulls equal nulls)."""
    return _raw(raw).groupBy(*RAW_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))


def duplicate_rows(raw: DataFrame) -> DataFrame:
    """Distinct raw rows that occur at least twice, with their copies."""
    return row_copies(raw).where(F.col("copies") >= 2)


def mark_double_loads(loaded: DataFrame) -> DataFrame:
    """Adds ``loaded_again``: whether an earlier load already brought the row's file.

    A load brings a file whole, so all of a file's rows under any but its lowest ``load_id`` are repeats. Rows that
    name no file count as loaded once. The join's small side has one row per file.
    """
    first = loaded.groupBy("object_name").agg(F.min("load_id").alias("first_load"))
    return loaded.join(first, "object_name", "left").select(
        *[loaded[c] for c in loaded.columns],
        F.coalesce(F.col("object_name").isNotNull() & (F.col("load_id") > F.col("first_load")), F.lit(False))
        .alias("loaded_again"))


def remove_double_loads(loaded: DataFrame) -> DataFrame:
    """The rows of each file's first load; equal rows within that load are separate edits and stay."""
    return mark_double_loads(loaded).where(~F.col("loaded_again")).drop("loaded_again")


def rebuild_from_lake(lake_rows: DataFrame, inventory: DataFrame, since, until) -> DataFrame:
    """Raw rows, with their file, rebuilt from listed lake files for ``since <= event_ts < until``, each file once."""
    lo, hi = to_utc_literal(parse_instant(since)), to_utc_literal(parse_instant(until))
    names = inventory.select(F.col("name").alias("object_name")).distinct()
    rows = lake_rows.where((F.col("event_ts") >= lo) & (F.col("event_ts") < hi))
    return _raw_with_file(rows.join(names, "object_name", "left_semi"))


def missed_rows(lake_rows: DataFrame, inventory: DataFrame, loaded: DataFrame) -> DataFrame:
    """Rows, with their file, of listed data files that no load has brought: none of ``loaded`` names them."""
    listed = inventory.where(is_data_object(F.col("name"))).select(F.col("name").alias("object_name")).distinct()
    missed = listed.join(loaded.select("object_name").distinct(), "object_name", "left_anti")
    return _raw_with_file(lake_rows.join(missed, "object_name", "left_semi"))
