"""Lake housekeeping and repair jobs over the object listing and lake contents.

Reads ``lake_objects``, ``lake_rows``, ``object_notices``, ``recentchanges`` and
``loaded_rows`` from a tables folder. The ``*_SQL`` constants state the results in plain SQL.
"""

from __future__ import annotations

import time

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changefeed.operators import lake_audit, notices, raw_repair
from changefeed.plans.defaults import DEFAULT_AS_OF, DEFAULT_SINCE, DEFAULT_UNTIL
from changefeed.sources.tables import read_table, table_path
from changefeed.schemas import LAKE_DATA_COLUMNS
from changefeed.session import checkpoint_root, scratch_path
from changefeed.sources.lake import MAX_ROWS_PER_FILE
from changefeed.sources.lake_files import dealt_for_merging, small_file_groups
from changefeed.sources.warehouse import FILE_COLUMN, LOAD_COLUMN, replace_raw_days, scan_raw, write_raw_table


def expired_lake_objects(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF,
                         days: int = lake_audit.RETENTION_DAYS) -> DataFrame:
    """Objects past the retention age at ``as_of``; nothing is deleted."""
    return lake_audit.expired_objects(read_table(spark, tables_dir, "lake_objects"), as_of, days)


def lake_usage_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Objects, data files and data bytes per bucket and lake day folder."""
    return lake_audit.usage_by_day(read_table(spark, tables_dir, "lake_objects"))


def late_files_after_marker(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Data files created after their folder was first marked complete."""
    parsed = notices.parse_notices(read_table(spark, tables_dir, "object_notices"), keep=("publish_time",))
    return lake_audit.late_files(parsed, read_table(spark, tables_dir, "lake_objects"))


def lake_vs_raw_hourly_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lake and raw-table row counts per event hour."""
    return lake_audit.hourly_reconciliation(read_table(spark, tables_dir, "lake_rows"),
                                            read_table(spark, tables_dir, "recentchanges"))


def rebuild_raw_from_lake(spark: SparkSession, tables_dir: str, since=DEFAULT_SINCE, until=DEFAULT_UNTIL,
                          raw_path: str | None = None) -> DataFrame:
    """Raw rows for ``[since, until)`` rebuilt from the listed lake files, each file once.

    With ``raw_path`` the rebuilt rows replace that raw table's day
    partitions inside the range (other days are untouched). They are stored
    with their file, so a later double load can still be told and repaired.
    """
    rows = raw_repair.rebuild_from_lake(read_table(spark, tables_dir, "lake_rows"),
                                        read_table(spark, tables_dir, "lake_objects"), since, until)
    if raw_path is not None:
        replace_raw_days(rows, raw_path, since, until)
    return rows.drop(FILE_COLUMN)


def load_missed_files(spark: SparkSession, tables_dir: str, raw_path: str | None = None, audit_path: str | None = None,
                      load_id: str | None = None) -> DataFrame:
    """The rows of lake files that no load ever brought to the raw table, with their file.

    With ``raw_path`` they are appended to that table under ``load_id``, and one audit row with their number goes to
    ``audit_path``. Files that the table already names are not loaded again, so a second run adds nothing; a run that is
    repeated under its own ``load_id`` replaces what it had written.
    """
    loaded = read_table(spark, tables_dir, "loaded_rows").select(FILE_COLUMN)
    load_id = load_id or f"missed-{time.time_ns()}"
    if raw_path is not None and (earlier := _loads_of(spark, raw_path)) is not None:
        loaded = loaded.union(earlier.where(F.col(LOAD_COLUMN) != load_id).select(FILE_COLUMN))
    rows = raw_repair.missed_rows(read_table(spark, tables_dir, "lake_rows"), read_table(spark, tables_dir, "lake_objects"),
                                  loaded)
    if raw_path is None:
        return rows
    checkpoint_root(spark)
    rows = rows.checkpoint()
    write_raw_table(rows.withColumn(LOAD_COLUMN, F.lit(load_id)), raw_path, mode="overwrite",
                    extra_partitions=(LOAD_COLUMN,), extra_columns=(FILE_COLUMN,))
    if audit_path is not None:
        rows.agg(F.count("*").alias("output_rows"), F.count_distinct(FILE_COLUMN).alias("files")).withColumn(
            LOAD_COLUMN, F.lit(load_id)).coalesce(1).write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic").partitionBy(LOAD_COLUMN).parquet(audit_path)
    return rows


def _loads_of(spark: SparkSession, raw_path: str) -> DataFrame | None:
    """Which load brought which file to a raw table; None before its first load."""
    try:
        return spark.read.schema(f"{FILE_COLUMN} string, {LOAD_COLUMN} string").parquet(raw_path)
    except AnalysisException:
        return None


def compact_lake_hours(spark: SparkSession, tables_dir: str, max_rows: int = MAX_ROWS_PER_FILE,
                       out_path: str | None = None) -> DataFrame:
    """Merge the small files of each lake folder into new ones of at most ``max_rows`` rows each.

    Reports, per folder with at least two small files, how many there were, their rows and the files that now hold
    them. The merged files go to ``out_path``, by default a new folder under the shared checkpoint folder. For a lake
    that keeps commits, ``sources.lake_files.compact_lake`` swaps them in as well.
    """
    name = F.col("object_name")
    folder = F.expr("left(object_name, length(object_name) - length(substring_index(object_name, '/', -1)))")
    rows = read_table(spark, tables_dir, "lake_rows").withColumn("folder", folder)
    files = rows.groupBy("folder", name).agg(F.count("*").alias("rows"))
    groups = small_file_groups(files, ["folder"], max_rows)
    small = rows.join(files.where(F.col("rows") < max_rows).select("object_name"), "object_name", "left_semi")
    out_path = out_path or scratch_path(spark, "merged-lake-files")
    schema = small.select(*LAKE_DATA_COLUMNS, "folder").schema
    (dealt_for_merging(small, groups, ["folder"], max_rows).select(*schema.names).write
     .option("maxRecordsPerFile", max_rows).partitionBy("folder").parquet(out_path))
    # A name without a folder is stored, and read back, as a null.
    merged = spark.read.schema(schema).parquet(out_path).select(
        F.coalesce("folder", F.lit("")).alias("folder"), F.col("_metadata.file_path").alias("file")).groupBy("folder").agg(
        F.count_distinct("file").alias("files_after"))
    return groups.join(merged, "folder")


def raw_duplicate_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows that occur more than once, with their copies."""
    return raw_repair.duplicate_rows(read_table(spark, tables_dir, "recentchanges"))


def remove_double_loads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The loaded rows without those of files that an earlier load had brought."""
    return raw_repair.remove_double_loads(read_table(spark, tables_dir, "loaded_rows"))


def repair_double_loads(spark: SparkSession, raw_path: str, since, until) -> DataFrame:
    """Rewrite the raw table's days in ``[since, until)`` that hold rows of files loaded again, without those rows.

    The rows to keep are first saved with ``checkpoint()`` in the session's shared checkpoint folder, so the rewrite
    no longer reads the table it replaces. They keep their load and file, so later loads and repairs work on the
    table as before. Returns the rows of the rewritten days.
    """
    checkpoint_root(spark)
    loaded = scan_raw(spark, raw_path, since=since, until=until, keep=(LOAD_COLUMN, FILE_COLUMN))
    marked = raw_repair.mark_double_loads(loaded).withColumn("day", F.to_date("event_ts"))
    days = marked.where("loaded_again").select("day").distinct()
    kept = marked.where(~F.col("loaded_again")).join(days, "day", "left_semi").select(*loaded.columns).checkpoint()
    replace_raw_days(kept, raw_path, since, until)
    return kept


_DATA_RULE = """NOT (suffix(name, '/') OR suffix(name, '_SUCCESS') OR suffix(name, '_metadata')
             OR suffix(name, '_common_metadata'))"""

LOAD_MISSED_FILES_SQL = f"""
SELECT object_name, event_ts AT TIME ZONE 'UTC' AS event_ts, wiki, type, user_name, bot, title,
       CAST(namespace_id AS BIGINT) AS namespace_id
FROM lake_rows
WHERE object_name IN (SELECT name FROM lake_objects WHERE {_DATA_RULE})
  AND object_name NOT IN (SELECT object_name FROM loaded_rows)
"""

EXPIRED_LAKE_OBJECTS_SQL = """
SELECT bucket, name, generation, size, created_at AT TIME ZONE 'UTC' AS created_at FROM lake_objects
WHERE created_at AT TIME ZONE 'UTC' <= TIMESTAMP '2026-02-18 12:00:00' - INTERVAL 1 DAY
"""

LAKE_USAGE_BY_DAY_SQL = f"""
SELECT bucket, regexp_extract(name, '^stream/dt=(\\d{{4}}-\\d{{2}}-\\d{{2}})/', 1) AS dt,
       count(*) AS objects,
       count(*) FILTER (WHERE {_DATA_RULE}) AS data_files,
       CAST(coalesce(sum(coalesce(size, 0)) FILTER (WHERE {_DATA_RULE}), 0) AS BIGINT) AS data_bytes
FROM lake_objects
WHERE regexp_matches(name, '^stream/dt=\\d{{4}}-\\d{{2}}-\\d{{2}}/')
GROUP BY 1, 2
"""

LATE_FILES_AFTER_MARKER_SQL = f"""
WITH parsed AS (
  SELECT publish_time AT TIME ZONE 'UTC' AS publish_time,
         list_filter(attributes, lambda a: a.key = 'bucketId')[1].value AS bucket,
         list_filter(attributes, lambda a: a.key = 'objectId')[1].value AS object
  FROM object_notices
),
markers AS (
  SELECT bucket, left(object, length(object) - 8) AS prefix, min(publish_time) AS first_marker_at
  FROM parsed
  WHERE bucket IS NOT NULL AND object IS NOT NULL AND suffix(object, '_SUCCESS')
    AND NOT starts_with(object, '.inprogress/') AND NOT starts_with(object, '.pending/')
  GROUP BY 1, 2
)
SELECT o.bucket, o.name, o.generation, o.created_at AT TIME ZONE 'UTC' AS created_at, m.first_marker_at,
       (epoch_us(o.created_at AT TIME ZONE 'UTC') - epoch_us(m.first_marker_at)) / 1e6 AS delay_seconds
FROM lake_objects o JOIN markers m ON o.bucket = m.bucket AND starts_with(o.name, m.prefix)
WHERE {_DATA_RULE.replace('name', 'o.name')} AND o.created_at AT TIME ZONE 'UTC' > m.first_marker_at
"""

LAKE_VS_RAW_HOURLY_RECONCILIATION_SQL = """
WITH l AS (SELECT date_trunc('hour', event_ts AT TIME ZONE 'UTC') AS event_hour, count(*) AS n
           FROM lake_rows GROUP BY 1),
     r AS (SELECT date_trunc('hour', event_ts AT TIME ZONE 'UTC') AS event_hour, count(*) AS n
           FROM recentchanges GROUP BY 1)
SELECT coalesce(l.event_hour, r.event_hour) AS event_hour, coalesce(l.n, 0) AS lake_count,
       coalesce(r.n, 0) AS raw_count, coalesce(r.n, 0) - coalesce(l.n, 0) AS diff
FROM l FULL OUTER JOIN r ON l.event_hour = r.event_hour
"""

REBUILD_RAW_FROM_LAKE_SQL = """
SELECT event_ts AT TIME ZONE 'UTC' AS event_ts, wiki, type, user_name, bot, title,
       CAST(namespace_id AS BIGINT) AS namespace_id
FROM lake_rows
WHERE object_name IN (SELECT name FROM lake_objects)
  AND event_ts AT TIME ZONE 'UTC' >= TIMESTAMP '2026-02-01 00:00:00'
  AND event_ts AT TIME ZONE 'UTC' < TIMESTAMP '2026-02-08 00:00:00'
"""

RAW_DUPLICATE_ROWS_SQL = """
SELECT event_ts AT TIME ZONE 'UTC' AS event_ts, wiki, type, user_name, bot, title,
       CAST(namespace_id AS BIGINT) AS namespace_id, count(*) AS copies
FROM recentchanges GROUP BY ALL HAVING count(*) >= 2
"""

REMOVE_DOUBLE_LOADS_SQL = """
SELECT load_id, object_name, event_ts AT TIME ZONE 'UTC' AS event_ts, wiki, type, user_name, bot, title, namespace_id
FROM loaded_rows QUALIFY load_id = min(load_id) OVER (PARTITION BY object_name)
"""
