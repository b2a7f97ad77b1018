"""Data-quality checks: not-null and unique.

Each check returns the offending rows, so an empty result is a pass. The
report form counts failures for many checks at once, one aggregation per
table, and is a small DataFrame with one row per check.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NOT_NULL = "not_null"
UNIQUE = "unique"


def check_not_null(df: DataFrame, column: str, where: Column | None = None) -> DataFrame:
    """Rows (inside the optional scope) whose ``column`` is null."""
    cond = F.col(column).isNull()
    if where is not None:
        cond = where & cond
    return df.where(cond)


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Non-null values of ``column`` that occur more than once, with their counts."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("count"))
        .where(F.col("count") > 1)
    )


def _table_checks(table_name: str, df: DataFrame, not_null: list[str], unique: list[str],
                  where: Column | None) -> DataFrame:
    """All checks of one table from a single evaluation of it: (column_name, test, failures) rows.

    With one unique column the table is grouped by that column once; the
    group sizes give the unique check and per-group null counts add up to
    the not-null checks. Without one, a single global aggregation suffices.
    """
    scoped = df.where(where) if where is not None else df
    names = [f"n{i}" for i in range(len(not_null))]
    if len(unique) == 1:
        key = unique[0]
        groups = scoped.groupBy(key).agg(
            F.count(F.lit(1)).alias("_rows"),
            *[F.count_if(F.col(c).isNull()).alias(n) for c, n in zip(not_null, names)])
        totals = groups.agg(
            *[F.sum(n).alias(n) for n in names],
            F.count_if(F.col(key).isNotNull() & (F.col("_rows") > 1)).alias("u0"))
        checks = [(c, NOT_NULL, n) for c, n in zip(not_null, names)] + [(key, UNIQUE, "u0")]
    else:
        totals = scoped.agg(F.count(F.lit(1)).alias("_rows"),
                            *[F.count_if(F.col(c).isNull()).alias(n) for c, n in zip(not_null, names)])
        checks = [(c, NOT_NULL, n) for c, n in zip(not_null, names)]
    parts = [_unique_count(table_name, scoped, column) for column in unique] if len(unique) > 1 else []
    if checks:
        pairs = ", ".join(f"'{c}', '{t}', coalesce({n}, 0L)" for c, t, n in checks)
        stacked = totals.selectExpr(f"stack({len(checks)}, {pairs}) as (column_name, test, failures)")
        parts.insert(0, stacked.select(F.lit(table_name).alias("table_name"), "column_name", "test", "failures"))
    return reduce(DataFrame.unionByName, parts)


def _unique_count(table_name: str, df: DataFrame, column: str) -> DataFrame:
    dupes = check_unique(df, column)
    return dupes.agg(F.count(F.lit(1)).alias("failures")).select(
        F.lit(table_name).alias("table_name"), F.lit(column).alias("column_name"),
        F.lit(UNIQUE).alias("test"), "failures")


def run_checks(tables: dict[str, DataFrame], not_null: dict[str, list[str]], unique: dict[str, list[str]],
               scopes: dict[str, Column] | None = None) -> DataFrame:
    """Failure counts of declared checks, each table evaluated once.

    ``not_null`` and ``unique`` map a table name to the columns checked;
    ``scopes`` optionally limits a table's checks to matching rows. Columns:
    table_name, column_name, test, failures, passed.
    """
    scopes = scopes or {}
    report = reduce(DataFrame.unionByName, [
        _table_checks(name, tables[name], not_null.get(name, []), unique.get(name, []), scopes.get(name))
        for name in dict.fromkeys([*not_null, *unique]) if not_null.get(name) or unique.get(name)])
    return report.select(
        "table_name", "column_name", "test",
        F.col("failures").cast("bigint").alias("failures"),
        (F.col("failures") == 0).alias("passed"),
    )
