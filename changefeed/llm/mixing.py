"""Mix sources to target weights by systematic sampling.

Within a source every document has the same expected number of copies: the source's target over its size in words.
Documents are laid end to end on a line, each as long as its expected copies; the line starts at one random
offset, and a document is emitted once for each integer boundary inside its stretch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from changefeed.sources.tables import read_table

WEIGHTS = (5, 2, 1)
MAX_REPEAT = 3
WORD = r"[^\x20\x09-\x0D]+"
BUCKETS = 1024
OFFSETS = 64
MAX_BROADCAST_SOURCES = 100_000


def text_size(text: Column) -> Column:
    """Number of words; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: dict, weights: dict, max_repeat: float = MAX_REPEAT) -> dict:
    """Words each source should give, so that together they give all words in the ratio of their weights.

    No target exceeds ``max_repeat`` times its source's size; what a source cannot give is shared among the
    others by weight, again until none is above.
    """
    left, open_, targets = float(sum(sizes.values())), set(sizes), {}
    while open_:
        total = sum(weights[s] for s in open_)
        full = {s for s in open_ if left * weights[s] / total > max_repeat * sizes[s]}
        if not full:
            return targets | {s: left * weights[s] / total for s in open_}
        targets |= {s: float(max_repeat * sizes[s]) for s in full}
        left -= sum(targets[s] for s in full)
        open_ -= full
    return targets


def _source_table(sized: DataFrame, weights: tuple, max_repeat: float) -> DataFrame:
    """``(source, source_size, target)``: one row per source name, the only thing collected here."""
    rows = sized.groupBy("source").agg(F.sum("size").alias("n")).collect()
    names = sorted((r["source"] for r in rows), key=lambda s: (s is None, s or ""))
    sizes = {r["source"]: r["n"] for r in rows}
    targets = source_targets(sizes, {s: weights[i % len(weights)] for i, s in enumerate(names)}, max_repeat)
    table = sized.sparkSession.createDataFrame([(s, sizes[s], targets[s]) for s in names],
                                               "source string, source_size long, target double")
    return F.broadcast(table) if len(names) <= MAX_BROADCAST_SOURCES else table


def _key(source: Column) -> Column:
    """A source name as a join key that is never null."""
    return F.coalesce(F.concat(F.lit("="), source), F.lit(""))


def _positions(sized: DataFrame) -> DataFrame:
    """Adds ``place``, each row's number from 1 on its source's line, without bringing a source together."""
    rows = sized.select(
        "*", _key(F.col("source")).alias("line"),
        F.floor(F.log2(F.col("size") + F.lit(1)) * 8).cast("int").alias("size_class"),
        F.pmod(F.xxhash64("id"), F.lit(BUCKETS)).cast("int").alias("bucket"))
    cell = ["line", "size_class", "bucket"]

    def before(*by: str) -> Column:
        window = Window.partitionBy(*by[:-1]).orderBy(by[-1]).rowsBetween(Window.unboundedPreceding, -1)
        return F.coalesce(F.sum("n").over(window), F.lit(0))

    cells = rows.groupBy(cell).agg(F.count("*").alias("n"))
    classes = cells.groupBy("line", "size_class").agg(F.sum("n").alias("n"))
    classes = classes.select("line", "size_class", before("line", "size_class").alias("class_start"))
    starts = cells.select(*cell, before(*cell).alias("cell_start")).join(classes, ["line", "size_class"]).select(
        *cell, (F.col("class_start") + F.col("cell_start")).alias("start"))
    nth = F.row_number().over(Window.partitionBy(cell).orderBy("size", "id"))
    return (rows.withColumn("nth", nth).join(starts, cell)
            .withColumn("place", F.col("start") + F.col("nth")).drop(*cell, "nth", "start"))


def plan_copies(sized: DataFrame, weights: tuple = WEIGHTS, max_repeat: int = MAX_REPEAT,
                seed: int = 7) -> DataFrame:
    """Adds ``source_size``, ``target`` and ``copies`` to rows of ``(id, source, size, ...)``.

    ``weights`` go to the sources by code point of their names, null last, and repeat. A source's line is ordered
    by size class, then by the bucket of the id's hash, so that the sample has the source's spread of lengths.
    The offset of a line is the one among ``OFFSETS`` seeded draws whose total comes nearest the target. The same
    rows always give the same mix; rows with equal id and size are interchangeable. A source without words, like
    an empty table, gives no copies.
    """
    sources = _source_table(sized, weights, max_repeat)
    placed = _positions(sized).alias("d").join(
        sources.alias("s"), _key(F.col("d.source")) == _key(F.col("s.source"))).select(
        "d.*", "source_size", "target",
        F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0).alias("expected"))

    def copies(offset: Column) -> Column:
        passed = lambda place: F.floor(F.col("expected") * place + offset)
        return F.least(passed(F.col("place")) - passed(F.col("place") - 1), F.lit(max_repeat))

    draws = F.array(*[F.pmod(F.xxhash64(_key(F.col("source")), F.lit(seed), F.lit(k)), F.lit(1024)) / 1024
                      for k in range(OFFSETS)])
    tried = placed.select("source", "size", "place", "expected", "target", F.explode(draws).alias("offset"))
    totals = tried.groupBy("source", "offset").agg(F.sum(F.col("size") * copies(F.col("offset"))).alias("taken"),
                                                  F.first("target").alias("target"))
    best = totals.groupBy("source").agg(
        F.min(F.struct(F.abs(F.col("taken") - F.col("target")), "offset"))["offset"].alias("offset"))
    offsets = best.select(_key(F.col("source")).alias("line"), "offset")
    return placed.withColumn("line", _key(F.col("source"))).join(offsets, "line").withColumn(
        "copies", copies(F.col("offset"))).drop("line", "place", "expected", "offset")


def mix_sources(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source",
                weights: tuple = WEIGHTS, max_repeat: int = MAX_REPEAT, seed: int = 7) -> DataFrame:
    """The mixed corpus: each row of ``docs`` as often as the mix takes it, with its columns unchanged."""
    sized = docs.select(F.col(doc_id).alias("id"), F.col(source).cast("string").alias("source"),
                        text_size(F.col(text)).alias("size"), F.struct("*").alias("row"))
    taken = plan_copies(sized, weights, max_repeat, seed).where("copies > 0")
    return taken.select("row", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select("row.*")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document of ``documents``: its words, its source's words and target, and the words the mix takes of it."""
    docs = read_table(spark, tables_dir, "documents")
    sized = docs.select(F.col("doc_id").alias("id"), "source", text_size(F.col("text")).alias("size"))
    return plan_copies(sized).select(F.col("id").alias("doc_id"), "size", "source_size", "target",
                                     (F.col("copies") * F.col("size")).cast("long").alias("taken"))
