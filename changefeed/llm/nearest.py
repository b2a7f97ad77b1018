"""Approximate nearest neighbours by cosine, with one vantage-point tree per shard of the vectors.

On unit vectors the Euclidean distance orders neighbours as the cosine does, and it obeys the triangle inequality:
the far side of a node's sphere needs a visit only if the sphere is nearer than the worst neighbour held so far. A
factor above one calls that off earlier; factor one restores exact search.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from changefeed.llm.frames import stored
from changefeed.session import ship_package
from changefeed.sources.tables import read_table

SHARD_ROWS = 8_000
BLOCK_ROWS = 4_000
LEAF_ROWS = 256
FACTOR = 1.5
SLACK = 1e-9


@dataclass
class Leaf:
    rows: np.ndarray


@dataclass
class Node:
    """Rows within ``radius`` of the vantage point are ``inside``, the others ``outside``."""

    point: np.ndarray
    radius: float
    inside: Node | Leaf
    outside: Node | Leaf


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Euclidean distances between unit vectors."""
    return np.sqrt(np.maximum(2 - 2 * (a @ b.T), 0))


class VantageTree:
    """A tree over distinct unit vectors, each with the sorted ids of all rows that hold it."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids, kind="stable")
        distinct, group = np.unique(vectors[order], axis=0, return_inverse=True)
        by_group = np.argsort(group.ravel(), kind="stable")
        self.ids = np.split(ids[order][by_group], np.cumsum(np.bincount(group.ravel()))[:-1])
        self.vectors = distinct
        self.units = distinct / np.linalg.norm(distinct, axis=1, keepdims=True)
        self.root = self._build(np.arange(len(distinct)), np.random.default_rng(len(distinct)))

    def _build(self, rows: np.ndarray, random: np.random.Generator) -> Node | Leaf:
        if len(rows) <= LEAF_ROWS:
            return Leaf(rows)
        point = self.units[random.choice(rows)]
        away = distances(self.units[rows], point[None])[:, 0]
        radius = float(np.median(away))
        near = away <= radius
        if near.all():
            return Leaf(rows)
        return Node(point, radius, self._build(rows[near], random), self._build(rows[~near], random))

    def search(self, queries: np.ndarray, k: int, factor: float) -> np.ndarray:
        """Distance from each query to its ``k``-th nearest row found, infinite if there are fewer; all go down together."""
        units = queries / np.linalg.norm(queries, axis=1, keepdims=True)
        worst = np.full((len(queries), k), np.inf)

        def visit(node: Node | Leaf, who: np.ndarray) -> None:
            if not len(who):
                return
            if isinstance(node, Leaf):
                away = np.hstack([worst[who], distances(units[who], self.units[node.rows])])
                worst[who] = np.partition(away, k - 1, axis=1)[:, :k]
                return
            gap = distances(units[who], node.point[None])[:, 0] - node.radius
            within = gap <= 0
            visit(node.inside, who[within])
            visit(node.outside, who[~within])
            open_ = np.abs(gap) * factor <= worst[who].max(axis=1) + SLACK
            visit(node.outside, who[within & open_])
            visit(node.inside, who[~within & open_])

        visit(self.root, np.arange(len(queries)))
        return worst.max(axis=1)

    def within(self, query: np.ndarray, radius: float, factor: float) -> np.ndarray:
        """Rows of ``self.vectors`` no farther from the query than ``radius``: every tied one, not any of them."""
        unit, found, nodes = (query / np.linalg.norm(query))[None], [], [self.root]
        while nodes:
            node = nodes.pop()
            if isinstance(node, Leaf):
                found.append(node.rows[distances(unit, self.units[node.rows])[0] <= radius + SLACK])
                continue
            gap = distances(unit, node.point[None])[0, 0] - node.radius
            if gap <= 0 or gap * factor <= radius + SLACK:
                nodes.append(node.inside)
            if gap > 0 or -gap * factor <= radius + SLACK:
                nodes.append(node.outside)
        return np.concatenate(found)


def usable(vectors: DataFrame, vec_id: str, vector: str) -> DataFrame:
    """``(id, vector)`` in double precision, without rows whose vector is null, empty, zero, or not wholly finite."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    rows = vectors.select(F.col(vec_id).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"))
    return rows.where(F.col("id").isNotNull() & F.forall("vector", finite) & F.exists("vector", lambda x: x != 0))


def packed(rows: DataFrame, per_group: int, group: str) -> DataFrame:
    """``(dim, <group>, ids, data)``: vectors of one length dealt by the hash of their id into groups of about ``per_group``."""
    sizes = rows.groupBy(F.size("vector").alias("dim")).agg(F.count("*").alias("n"))
    groups = F.ceil(F.col("n") / per_group)
    dealt = rows.withColumn("dim", F.size("vector")).join(F.broadcast(sizes), "dim").withColumn(
        group, F.pmod(F.xxhash64("id"), groups).cast("int"))
    return dealt.groupBy("dim", group).agg(F.collect_list("id").alias("ids"), F.flatten(F.collect_list("vector")).alias("data"))


def build_index(vectors: DataFrame, vec_id: str = "vec_id", vector: str = "embedding",
                shard_rows: int = SHARD_ROWS) -> DataFrame:
    """``(dim, shard, tree)``: every usable row, in a tree per shard of about ``shard_rows`` rows."""
    ship_package(vectors.sparkSession)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, dim in enumerate(batch["dim"].to_pylist()):
                ids, data = (batch[c][i].values.to_numpy() for c in ("ids", "data"))
                tree = pickle.dumps(VantageTree(ids, data.reshape(-1, dim)))
                yield pa.RecordBatch.from_pydict({"dim": pa.array([dim], pa.int32()), "shard": batch["shard"][i:i + 1],
                                                  "tree": [tree]})

    shards = packed(usable(vectors, vec_id, vector), shard_rows, "shard")
    return stored(shards.mapInArrow(build, "dim int, shard int, tree binary"), "vantage-trees")


def nearest(index: DataFrame, queries: DataFrame, k: int = 5, vec_id: str = "vec_id", vector: str = "embedding",
            factor: float = FACTOR, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: each query's ``k`` nearest rows of the index other than its own id.

    Queries meet the shards in blocks of about ``block_rows``. Scores are cosines of the original vectors; ties go to
    the smaller id, also among any number of equal vectors. Of rows that repeat an id, the nearest counts. Queries without a usable vector give no rows, and vectors
    are compared only with those of the same length.
    """
    ship_package(queries.sparkSession)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, dim in enumerate(batch["dim"].to_pylist()):
                tree = pickle.loads(batch["tree"][i].as_py())
                ids, data = (batch[c][i].values.to_numpy() for c in ("ids", "data"))
                data = data.reshape(-1, dim)
                reach = tree.search(data, k + 1, factor)
                out = [(own, other, score) for own, query, radius in zip(ids, data, reach, strict=True)
                       for other, score in matches(tree, own, query, tree.within(query, radius, factor))]
                columns = list(zip(*out, strict=True)) or [[], [], []]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
                    columns, (pa.int64(), pa.int64(), pa.float64()), strict=True)], ["query_id", "vec_id", "score"])

    def matches(tree: VantageTree, own: int, query: np.ndarray, rows: np.ndarray) -> list[tuple[int, float]]:
        vectors = tree.vectors[rows]
        norms = np.sqrt((vectors * vectors).sum(axis=1)) * np.sqrt((query * query).sum())
        scores = (vectors * query).sum(axis=1) / norms
        # Of tied rows, those with the smallest ids: each holds one at least.
        best = np.lexsort([[tree.ids[row][0] for row in rows], -scores])[:k + 1]
        rows, scores = rows[best], scores[best]
        pairs = [(other, float(s)) for s, row in zip(scores, rows, strict=True)
                 for other in tree.ids[row][:k + 1] if other != own]
        return sorted(pairs, key=lambda p: (-p[1], p[0]))[:k]

    blocks = packed(usable(queries, vec_id, vector), block_rows, "block")
    counts = blocks.groupBy("dim").agg(F.collect_list("block").alias("blocks"))
    pairs = index.join(counts, "dim").withColumn("block", F.explode("blocks")).drop("blocks")
    pairs = pairs.repartition("dim", "shard", "block").join(blocks, ["dim", "block"]).select("dim", "tree", "ids", "data")
    found = pairs.mapInArrow(search, "query_id long, vec_id long, score double").groupBy("query_id", "vec_id").agg(
        F.max("score").alias("score"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 5 nearest rows of ``embeddings`` for each row whose id is divisible by 50."""
    vectors = read_table(spark, tables_dir, "embeddings").select("vec_id", "embedding")
    return nearest(build_index(vectors), vectors.where(F.col("vec_id") % 50 == 0))
