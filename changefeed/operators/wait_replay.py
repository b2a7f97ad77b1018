"""The folder stability wait replayed over an object listing.

The streaming wait (``changefeed.streaming.readiness``) lists a folder every
``poll_seconds`` after a marker's notice and emits the marker at the first
listing that equals the ``stable_needed`` listings before it with at least
one data file; a newer marker of the same folder restarts the wait. Given
the object listing with creation times, the same outcome can be computed
in batch, which lets the stream's rule be checked against history.

Listings only change when a data object is created, so no poll is
materialized. Poll ``k`` (``k >= 1``) happens at ``s + k * poll_seconds``
(``s`` = the marker's notice time) and first sees an object created at
``c`` when ``k = max(1, ceil((c - s) / poll_seconds))``. Objects seen by the
first poll form the base; every later object changes the listing at its
poll index ``j >= 2``. With ``n = stable_needed`` and ``J`` the set of those
indices, the wait ends at the smallest ``k >= max(n + 1, j_min + n)`` such
that no element of ``J`` lies in ``(k - n, k]``.

Scale: objects and markers of a folder are put in one time-ordered sequence;
a running "latest marker" assigns each late object to exactly one marker,
so no marker × object pairs are formed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from changefeed.functions.paths import folder_glob_uri, is_data_object
from changefeed.operators.readiness import STABLE_NEEDED, objects_by_folder

POLL_SECONDS = 30


def replay_wait(markers: DataFrame, inventory: DataFrame, poll_seconds: int = POLL_SECONDS,
                stable_needed: int = STABLE_NEEDED) -> DataFrame:
    """When each marker's wait would have ended.

    ``markers``: deduplicated marker notices with ``bucket, prefix,
    generation, arrival_seq, publish_time``. ``inventory``: object listing
    with ``bucket, name, size, created_at``. Returns one row per marker that
    becomes ready before a newer marker of its folder arrives.
    """
    if stable_needed < 1:
        raise ValueError("stable_needed must be at least 1")
    n = stable_needed
    step = float(poll_seconds)
    folder = ["bucket", "prefix"]
    m = markers.select(*folder, "generation", "arrival_seq", F.col("publish_time").alias("s"))
    m = m.withColumn("next_s", F.lead("s").over(Window.partitionBy(*folder).orderBy("arrival_seq")))

    objs = objects_by_folder(inventory.where(is_data_object(F.col("name"))).select(
        "bucket", "name", F.coalesce("size", F.lit(0)).alias("size"), "created_at"),
        only=m.select("bucket", F.col("prefix").alias("folder")))
    seq = objs.select(*[F.col("bucket"), F.col("folder").alias("prefix")], F.col("created_at").alias("t"),
                      F.lit(0).alias("kind"), F.lit(1).alias("cnt"), F.col("size"),
                      F.lit(None).cast("long").alias("mid"), F.lit(None).cast("timestamp").alias("ms"))
    probes = m.select(*folder, (F.col("s") + F.make_dt_interval(secs=F.lit(step))).alias("t"),
                      F.lit(1).alias("kind"), F.lit(0).alias("cnt"), F.lit(0).cast("long").alias("size"),
                      F.col("arrival_seq").alias("mid"), F.col("s").alias("ms"))
    ordered = Window.partitionBy(*folder).orderBy("t", "kind").rowsBetween(Window.unboundedPreceding, 0)
    run = seq.unionByName(probes).select(
        "*",
        F.sum("cnt").over(ordered).alias("seen"),
        F.sum("size").over(ordered).alias("seen_size"),
        F.last("mid", ignorenulls=True).over(ordered).alias("owner"),
        F.last("ms", ignorenulls=True).over(ordered).alias("owner_s"),
    )
    base = run.where(F.col("kind") == 1).select(
        F.col("mid").alias("arrival_seq"), F.col("seen").alias("base_count"), F.col("seen_size").alias("base_size"))
    # Objects created after a marker's first poll, each owned by the latest marker before it.
    late = run.where((F.col("kind") == 0) & F.col("owner").isNotNull()).select(
        F.col("owner").alias("arrival_seq"), "size",
        F.ceil((F.unix_micros("t") - F.unix_micros("owner_s")) / F.lit(step * 1e6)).cast("long").alias("j"))

    per_marker = m.join(base, "arrival_seq")
    jmin = late.groupBy("arrival_seq").agg(F.min("j").alias("jmin"))
    start = per_marker.join(jmin, "arrival_seq", "left").select(
        "*",
        F.when(F.col("base_count") > 0, F.lit(1)).otherwise(F.col("jmin")).alias("first_seen"))
    start = start.withColumn("k0", F.greatest(F.lit(n + 1), F.col("first_seen") + n))

    steps = late.select("arrival_seq", "j").distinct()
    steps = steps.withColumn("next_j", F.lead("j").over(Window.partitionBy("arrival_seq").orderBy("j")))
    steps = steps.join(start.select("arrival_seq", "k0"), "arrival_seq")
    verdict = steps.groupBy("arrival_seq").agg(
        F.count_if((F.col("j") > F.col("k0") - n) & (F.col("j") <= F.col("k0"))).alias("blocked"),
        F.min(F.when((F.col("j") >= F.col("k0") - n + 1)
                     & (F.col("next_j").isNull() | (F.col("next_j") > F.col("j") + n)),
                     F.col("j") + n)).alias("after_gap"))
    decided = start.join(verdict, "arrival_seq", "left").select(
        "*",
        F.when(F.col("first_seen").isNull(), F.lit(None))
        .when(F.coalesce(F.col("blocked"), F.lit(0)) == 0, F.col("k0"))
        .otherwise(F.col("after_gap")).alias("ready_poll"))
    decided = decided.where(F.col("ready_poll").isNotNull()).withColumn(
        "ready_at", F.col("s") + F.make_dt_interval(secs=(F.col("ready_poll") * F.lit(step)).cast("double")))
    decided = decided.where(F.col("next_s").isNull() | (F.col("ready_at") < F.col("next_s")))

    grown = late.join(decided.select("arrival_seq", "ready_poll"), "arrival_seq").where(
        F.col("j") <= F.col("ready_poll")).groupBy("arrival_seq").agg(
        F.count(F.lit(1)).alias("grown"), F.sum("size").alias("grown_size"))
    out = decided.join(grown, "arrival_seq", "left")
    return out.select(
        "bucket", "prefix", "generation", F.col("s").alias("marker_at"),
        F.col("ready_poll").cast("int").alias("ready_poll"), "ready_at",
        (F.col("base_count") + F.coalesce(F.col("grown"), F.lit(0))).cast("bigint").alias("ready_count"),
        (F.col("base_size") + F.coalesce(F.col("grown_size"), F.lit(0))).cast("bigint").alias("ready_total_size"),
        folder_glob_uri(F.col("bucket"), F.col("prefix")).alias("folder_uri"),
    )
