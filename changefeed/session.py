"""Spark session settings the library relies on."""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.sql import SparkSession

# Settings every job assumes: UTC event time, exact timestamps in Parquet,
# the last value winning for a repeated JSON key, and small batches for Python
# workers, which hold whole texts. (Writers state their partition overwrite
# mode themselves rather than changing the session's.)
REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "500",
}

CLUSTER_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
}


def large_input_conf(total_cores: int, target_partition_mb: int = 128) -> dict:
    """Settings for a cluster reading tens of terabytes.

    Shuffles start with many partitions (a few per core, at least 2,000) and
    adaptive execution merges them to about ``target_partition_mb`` each, so
    a stage neither spills from oversized partitions nor drowns in tiny ones;
    skewed partitions of a join are split; scan splits match the target size;
    streaming state lives in RocksDB so large dedup state is not held on the
    JVM heap.
    """
    return {
        "spark.sql.shuffle.partitions": str(max(2000, 3 * total_cores)),
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(max(2000, 3 * total_cores)),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": f"{target_partition_mb}m",
        "spark.sql.files.maxPartitionBytes": f"{target_partition_mb}m",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    }


def build_session(master: str | None = None, app_name: str = "changefeed",
                  shuffle_partitions: int | None = None, extra: dict | None = None,
                  total_cores: int | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs need.

    ``total_cores`` (the cluster's executor cores) adds ``large_input_conf``;
    local runs pass ``shuffle_partitions`` instead.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    sized = large_input_conf(total_cores) if total_cores else {}
    for key, value in {**CLUSTER_CONF, **sized, **REQUIRED_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    apply_required_conf(spark)
    return spark


def apply_required_conf(spark: SparkSession) -> None:
    """Set the runtime SQL settings the jobs depend on, on an existing session."""
    for key, value in REQUIRED_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints and lineage cuts.

    A cluster names it in ``spark.checkpoint.dir``; jobs read it from the
    session. Only a local session without that setting (a test, for example)
    gets a fresh private folder, which is then recorded on the session.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    local = tempfile.mkdtemp(prefix="changefeed-chk-")
    spark.conf.set("spark.checkpoint.dir", local)
    spark.sparkContext.setCheckpointDir(local)
    return local


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the shared checkpoint root for one run."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by the executors' Python workers, once per application.

    Python functions that run on executors (the stateful streaming steps)
    are sent by reference, so the workers must import ``changefeed``. When
    it is not installed there, a zip of the package's sources is added with
    ``addPyFile`` and Spark distributes it.
    """
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    root = os.path.dirname(package_dir)
    archive = os.path.join(tempfile.mkdtemp(prefix="changefeed-pkg-"), "changefeed.zip")
    with zipfile.ZipFile(archive, "w") as zf:
        for folder, _dirs, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, root))
    sc.addPyFile(archive)
    _SHIPPED.add(sc.applicationId)
