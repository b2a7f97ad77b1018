"""The trie of conversation prefixes: which openings conversations share, and what computing them once would save.

A node is a sequence of first turns, told by two 64-bit hashes of them, so that texts are never shuffled. Totals over
subtrees are rolled up by centroid decomposition: a component of the trie is split at the node below which just over
half of its weight lies; the total below it is added to the nodes on the path from there to the component's top; then
the parts are handled in the same way. However deep or lopsided the trie is, each node is visited about log(n) times.
Components too large for one task are split by Spark joins, all others inside tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from changefeed.llm.frames import stored
from changefeed.session import ship_package

COMPONENT_TURNS = 1_000_000
NODE = ["depth", "x1", "x2"]
SPOT = ["conv_id", "depth"]
TOTALS = ["n_leaves", "saved_tokens"]


def prefix_paths(conversations: DataFrame, conv_id: str, turn: str, role: str, text: str) -> DataFrame:
    """One row per turn: the node it leads to (``x1, x2``), that node's parent, and the turns from there on."""
    content = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (role, text)]
    turns = conversations.where(F.col(conv_id).isNotNull()).select(
        F.col(conv_id).cast("long").alias("conv_id"), F.col(turn).alias("turn"), F.xxhash64(*content).alias("h1"),
        F.xxhash64(F.lit(1), *content).alias("h2"), F.octet_length(content[1]).cast("long").alias("bytes"))
    ordered = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "h1", "h2")
    so_far = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = turns.withColumn("depth", F.row_number().over(ordered).cast("long")).select(
        "*", F.xxhash64("depth", "h1").alias("t1"), F.xxhash64("depth", "h2").alias("t2"))
    return placed.select(
        *SPOT, "bytes", F.bit_xor("t1").over(so_far).alias("x1"), F.bit_xor("t2").over(so_far).alias("x2"), "t1", "t2",
        F.first("t1").over(so_far).alias("component"),
        (F.count("*").over(Window.partitionBy("conv_id")) - F.col("depth") + 1).alias("rest"),
    ).select("*", F.col("x1").bitwiseXOR(F.col("t1")).alias("p1"), F.col("x2").bitwiseXOR(F.col("t2")).alias("p2")
             ).drop("t1", "t2")


def component_tops(up: np.ndarray) -> np.ndarray:
    """The highest node that each node reaches over ``up`` (-1 at a top)."""
    top = np.where(up >= 0, up, np.arange(len(up)))
    while (top[top] != top).any():
        top = top[top]
    return top


def subtree_sums(parent: np.ndarray, weight: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Sums of ``values`` (one row per node) over the subtree of each node of a forest.

    ``parent`` is an index, or -1. ``weight`` is a positive number per node summed over its subtree. All components
    are split at their centroids at once.
    """
    up, weight, sums = parent.copy(), weight.copy(), values.copy()
    while (up >= 0).any():
        # Nodes with more than half of the weight form a path from the top; the centroid is its end.
        heavy = 2 * weight > weight[component_tops(up)]
        inner = np.zeros(len(up), bool)
        inner[up[heavy & (up >= 0)]] = True
        centroids = np.flatnonzero(heavy & ~inner)
        step = up[centroids]
        up[centroids] = -1
        below = np.zeros_like(sums)
        np.add.at(below, component_tops(up), values)
        total, gone = below[centroids], weight[centroids]
        sums[centroids] += total - values[centroids]
        while (on := step >= 0).any():
            step, total, gone = step[on], total[on], gone[on]
            sums[step] += total
            weight[step] -= gone
            step = up[step]
        is_centroid = np.zeros(len(up) + 1, bool)
        is_centroid[centroids] = True
        up[is_centroid[up]] = -1
    return sums


def split_components(tree: DataFrame, paths: DataFrame, limit: int) -> DataFrame:
    """Split components of more than ``limit`` turns at their centroids until none is left.

    ``tree`` has one row per node with its ``component``, ``weight``, own ``values`` and ``totals`` gathered so far.
    """
    while True:
        large = tree.groupBy("component").agg(F.max("weight").alias("whole")).where(F.col("whole") > limit)
        if large.isEmpty():
            return tree
        inside = tree.join(large, "component")
        centroid = inside.where(2 * F.col("weight") > F.col("whole")).groupBy("component").agg(F.max_by(
            F.struct(*SPOT, "x1", "x2", "weight", "values"), "depth").alias("c"))
        # Below the centroid lies a node whose path goes through one of the centroid's children.
        branch = paths.select("conv_id", (F.col("depth") - 1).alias("at"), "p1", "p2", F.xxhash64(*NODE).alias("part"))
        below = inside.join(centroid, "component").where("depth > c.depth").join(branch, "conv_id").where(
            "at = c.depth AND p1 = c.x1 AND p2 = c.x2").select(*SPOT, "component", "part", "values")
        below = stored(below, "trie-parts")
        sums = F.array(*[F.coalesce(F.sum(F.col("values")[i]), F.lit(0)) for i in range(len(TOTALS))])
        centroid = centroid.join(below.groupBy("component").agg(sums.alias("sums")), "component", "left").select(
            "component", "c", F.coalesce("sums", F.array(*[F.lit(0).cast("long")] * len(TOTALS))).alias("sums"))
        above = centroid.join(paths.select("conv_id", *NODE), F.col("c.conv_id") == F.col("conv_id")).where(
            "depth < c.depth").select("component", *NODE, F.zip_with("sums", "c.values", lambda a, b: a + b).alias("more"),
                                      F.col("c.weight").alias("less"))
        above = above.join(tree.select("component", *NODE, "conv_id"), ["component", *NODE]).select(
            *SPOT, "more", "less", F.lit(None).cast("long").alias("own_part"))
        itself = centroid.select("c.conv_id", "c.depth", F.col("sums").alias("more"),
                                 (F.col("c.weight") - 1).alias("less"), F.xxhash64("c.depth", "c.x1", "c.x2", F.lit(0)))
        changed = tree.join(below.select(*SPOT, "part"), SPOT, "left").join(above.union(itself), SPOT, "left")
        tree = stored(changed.select(
            *SPOT, "x1", "x2", "parent_conv_id", "values", F.coalesce("own_part", "part", "component").alias("component"),
            (F.col("weight") - F.coalesce("less", F.lit(0))).alias("weight"),
            F.when(F.col("more").isNull(), F.col("totals")).otherwise(
                F.zip_with("totals", "more", lambda a, b: a + b)).alias("totals")), "trie")


def _rolled_up(table: pa.Table) -> pa.RecordBatch:
    """Totals of the nodes of whole components."""
    conv, depth, above, weight = (table[c].to_numpy() for c in (*SPOT, "parent_conv_id", "weight"))
    names, code = np.unique(np.concatenate([conv, above]), return_inverse=True)
    n, width = len(conv), int(depth.max()) + 1
    spot, parent_spot = code[:n] * width + depth, code[n:] * width + depth - 1
    order = np.argsort(spot)
    at = order[np.minimum(np.searchsorted(spot, parent_spot, sorter=order), n - 1)]
    component = table["component"].to_numpy()
    parent = np.where((spot[at] == parent_spot) & (component[at] == component) & (depth > 1), at, -1)
    values, totals = (table[c].combine_chunks().flatten().to_numpy().reshape(n, -1) for c in ("values", "totals"))
    sums = subtree_sums(parent, weight, values) + totals
    return pa.RecordBatch.from_arrays([pa.array(conv), pa.array(depth), *(pa.array(c) for c in sums.T)], [*SPOT, *TOTALS])


def _roll_up_components(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Handle sorted nodes in pieces of whole components, which hold few enough turns for one task."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        component = batch["component"].to_numpy()
        start = int(np.searchsorted(component, component[-1]))
        if start or (held and held[-1]["component"][-1].as_py() != component[-1]):
            held.append(batch.slice(0, start))
            ready = pa.Table.from_batches(held)
            if ready.num_rows:
                yield _rolled_up(ready)
            held = []
        held.append(batch.slice(start))
    if held:
        yield _rolled_up(pa.Table.from_batches(held))


def _digest_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's sorted ids, comma-joined. The ids stream by, however many end at one node."""
    node, digest = None, None
    for batch in batches:
        done = []
        for *key, conv_id in zip(*(batch[c].to_pylist() for c in (*NODE, "conv_id")), strict=True):
            if key != node:
                if node is not None:
                    done.append((*node, digest.hexdigest()))
                node, digest = key, hashlib.sha256(b"%d" % conv_id)
            else:
                digest.update(b",%d" % conv_id)
        yield _digests(done)
    yield _digests([(*node, digest.hexdigest())] if node is not None else [])


def _digests(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows, strict=True)) or [[]] * 4
    types = (*[pa.int64()] * 3, pa.string())
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)],
                                      [*NODE, "ends_sha256"])


def prefix_trie(conversations: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role",
                text: str = "text", members: DataFrame | None = None, limit: int = COMPONENT_TURNS) -> DataFrame:
    """One row per node of the trie of conversation prefixes, the empty prefix included.

    ``conv_id`` (the smallest conversation that starts with the prefix) and ``depth`` (turns) name the node and
    ``parent_conv_id`` its parent. ``n_convs`` conversations start with the prefix, ``n_children`` nodes continue it
    and ``n_leaves`` childless nodes lie in its subtree. ``saved_tokens`` sums, over the subtree, the bytes of the last
    turn's text times the conversations beyond the first. ``ends_sha256`` is a digest of the ids of the conversations
    that end there.

    Turns are ordered by ``turn``, null first, then by their content. A null role or text counts as empty. Rows
    without a conversation id are left out. ``members`` (one id column) adds conversations without any turn. Without
    any conversation there is no node. Rows that repeat a turn are turns of their own.
    """
    ship_package(conversations.sparkSession)
    paths = stored(prefix_paths(conversations, conv_id, turn, role, text), "conversation-paths")
    nodes = paths.groupBy(*NODE).agg(
        *[F.min(c).alias(c) for c in ("conv_id", "p1", "p2", "bytes", "component")], F.count("*").alias("n_convs"),
        F.sum("rest").alias("weight"))
    nodes = stored(nodes, "trie-nodes")
    up = [(F.col("depth") + 1).alias("depth"), F.col("x1").alias("p1"), F.col("x2").alias("p2")]
    children = nodes.where("depth > 1").groupBy((F.col("depth") - 1).alias("depth"), F.col("p1").alias("x1"),
                                                F.col("p2").alias("x2")).agg(F.count("*").alias("n_children"))
    known = nodes.join(nodes.select(*up, F.col("conv_id").alias("parent_conv_id")), ["depth", "p1", "p2"], "left").join(
        children, NODE, "left").select(
        *SPOT, "x1", "x2", "component", "weight", "n_convs", F.coalesce("parent_conv_id", F.lit(-1)).alias("parent_conv_id"),
        F.coalesce("n_children", F.lit(0)).alias("n_children"),
        F.array(F.col("n_children").isNull().cast("long"), (F.col("n_convs") - 1) * F.col("bytes")).alias("values"))
    known = stored(known, "trie-nodes")

    tree = known.select(*SPOT, "x1", "x2", "parent_conv_id", "values", "component", "weight",
                        F.array(F.lit(0).cast("long"), F.lit(0).cast("long")).alias("totals"))
    tree = split_components(tree, paths, limit)
    rolled = tree.select("component", *SPOT, "parent_conv_id", "weight", "values", "totals").repartition(
        "component").sortWithinPartitions("component").mapInArrow(
        _roll_up_components, "conv_id long, depth long, n_leaves long, saved_tokens long")

    ids = paths.select("conv_id")
    if members is not None:
        ids = ids.union(members.select(F.col(members.columns[0]).cast("long"))).where("conv_id IS NOT NULL")
    ids = ids.distinct()
    zero = F.lit(0).cast("long")
    turnless = ids.join(paths.where("depth = 1"), "conv_id", "left_anti").select(
        zero.alias("depth"), zero.alias("x1"), zero.alias("x2"), "conv_id")
    ends = paths.where("rest = 1").select(*NODE, "conv_id").union(turnless).repartition(*NODE).sortWithinPartitions(
        *NODE, "conv_id").mapInArrow(_digest_ends, "depth long, x1 long, x2 long, ends_sha256 string")

    below = known.join(rolled, SPOT).select(*NODE, "conv_id", "parent_conv_id", "n_convs", "n_children", *TOTALS)
    below = stored(below, "trie-totals")
    first = below.where("depth = 1").agg(F.count("*").alias("n_children"), *[F.sum(c).alias(c) for c in TOTALS])
    # Both sides are single rows.
    root = ids.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0").join(
        first, how="cross").select(
        zero.alias("depth"), zero.alias("x1"), zero.alias("x2"), "conv_id", F.lit(None).cast("long").alias("parent_conv_id"),
        "n_convs", "n_children", F.greatest(F.coalesce("n_leaves", zero), F.lit(1)), F.coalesce("saved_tokens", zero))
    smallest = root.select(F.col("conv_id").alias("top"))
    below = below.join(F.broadcast(smallest), how="cross").withColumn(
        "parent_conv_id", F.when(F.col("depth") == 1, F.col("top")).otherwise(F.col("parent_conv_id"))).drop("top")
    empty = hashlib.sha256(b"").hexdigest()
    return below.union(root).join(ends, NODE, "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", *TOTALS,
        F.coalesce("ends_sha256", F.lit(empty)).alias("ends_sha256"))
