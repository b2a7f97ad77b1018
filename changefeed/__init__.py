"""Change-event analytics on Spark.

The package turns a feed of page-change events into dashboard tables:

* ``functions`` – column expressions shared by batch and streaming code
  (JSON coercion, text stripping, object-path rules, time columns).
* ``sources`` – readers and writers: the event topic, the Parquet lake,
  storage notices, the raw warehouse table and the staging table.
* ``operators`` – ``DataFrame -> DataFrame`` transformations: feed
  extraction, curation, notice handling, folder readiness, loading,
  staging, marts, repairs and data-quality checks.
* ``plans`` – jobs that compose operators over named tables, one per
  report or maintenance task, each callable as ``job(spark, tables_dir)``.
* ``streaming`` – Structured Streaming versions of the capture, curation,
  notice and readiness stages.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
