"""Removal of lines that many documents share: menus, disclaimers, signatures.

Only hashes of lines are shuffled. They are dealt out by ranges of the hash and sorted by document within each, so
that one pass sees a line's first document before all others. What comes back to a document is a bitmap of the lines
it keeps, stored only where a line goes. The few most frequent lines, which could fill one range alone, are summed up
per task instead and looked up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from changefeed.llm.frames import free_name, stored
from changefeed.sources.tables import read_table

MIN_CHARS = 20
MIN_DOCS = 3
FREQUENT_LINES = 64
TRACKED_LINES = 10_000

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
EDGE_SPACE = " \t\n\x0b\x0c\r"
LINE = ["hash", "check"]
ROW = ["id", "text_hash"]


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def hashed_lines(docs: DataFrame, doc_id: str, text: str, min_chars: int) -> DataFrame:
    """``(id, text_hash, line, hash, check)`` per line that is long enough; 128 bits stand for its key."""
    lines = docs.where(F.col(doc_id).isNotNull()).select(
        F.col(doc_id).alias("id"), F.xxhash64(text).alias("text_hash"),
        F.posexplode(_lines(F.translate(text, UPPER, LOWER))).alias("line", "key"))
    lines = lines.withColumn("key", F.btrim("key", F.lit(EDGE_SPACE))).where(F.length("key") >= min_chars)
    return lines.select(*ROW, "line", F.xxhash64("key").alias("hash"), F.xxhash64(F.lit(1), "key").alias("check"))


def dropped_lines(lines: DataFrame, min_docs: int) -> DataFrame:
    """``(id, text_hash, line)`` of the lines to drop: those of all but the last document that holds them."""
    top = lines.select(F.expr(f"approx_top_k(hash, {FREQUENT_LINES}, {TRACKED_LINES})").alias("top")).first()["top"]
    frequent = F.col("hash").isin([row["item"] for row in top or []])

    ranges = lines.where(~frequent).repartitionByRange(*LINE).sortWithinPartitions(*LINE, F.desc("id"), "line")
    documents = F.dense_rank().over(Window.partitionBy(*LINE).orderBy(F.desc("id")))
    streamed = ranges.withColumn("nth", documents).withColumn("docs", F.max("nth").over(Window.partitionBy(*LINE)))
    streamed = streamed.where((F.col("nth") > 1) & (F.col("docs") >= min_docs))

    # At most FREQUENT_LINES rows, however large the corpus is.
    known = lines.where(frequent).groupBy(*LINE).agg(F.max("id").alias("last"), F.count_distinct("id").alias("docs"))
    looked_up = lines.where(frequent).join(F.broadcast(known.where(F.col("docs") >= min_docs)), LINE)
    return streamed.select(*ROW, "line").union(looked_up.where("id < last").select(*ROW, "line"))


def keep_bitmaps(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", min_chars: int = MIN_CHARS,
                 min_docs: int = MIN_DOCS) -> DataFrame:
    """``(id, text_hash, keep)`` of the documents that lose lines.

    ``keep`` maps a block of 64 lines to one bit per line, set for lines that stay; blocks that stay whole are absent.
    """
    dropped = dropped_lines(stored(hashed_lines(docs, doc_id, text, min_chars), "hashed-lines"), min_docs)
    blocks = dropped.groupBy(*ROW, F.floor(F.col("line") / 64).cast("int").alias("block")).agg(
        F.bit_or(F.expr("shiftleft(1L, line % 64)")).alias("gone"))
    return blocks.groupBy(*ROW).agg(F.map_from_entries(F.collect_list(
        F.struct("block", F.bitwise_not("gone")))).alias("keep"))


def drop_repeated_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", min_chars: int = MIN_CHARS,
                        min_docs: int = MIN_DOCS, counts: tuple[str, str] | None = None) -> DataFrame:
    """The documents without the lines that at least ``min_docs`` of them hold; ``counts`` names two new columns.

    Lines compare without white space at their ends and without regard to the case of A-Z; shorter ones than
    ``min_chars`` always stay. The document with the largest id keeps its copies. The columns stay as they are; the
    counts are the lines before and the lines dropped. A null text stays null and counts as one empty line. Rows that
    repeat an id count as one document. A row without an id loses nothing and makes no other row lose a line.
    """
    own = [free_name(docs, name) for name in (*ROW, "keep")]
    bitmaps = keep_bitmaps(docs, doc_id, text, min_chars, min_docs).toDF(*own)
    rows = docs.withColumn(own[0], F.col(doc_id)).withColumn(own[1], F.xxhash64(text)).join(bitmaps, own[:2], "left")
    keep = F.col(own[2])
    # One entry per block up to the last with a gap, so that each line finds its bit at once.
    bits = F.transform(F.sequence(F.lit(0), F.array_max(F.map_keys(keep))),
                       lambda block: F.coalesce(F.try_element_at(keep, block), F.lit(-1).cast("long")))
    gaps = free_name(rows, "bits")
    rows = rows.withColumn(gaps, bits)
    kept = F.filter(_lines(F.col(text)), lambda _, i: F.coalesce(
        F.getbit(F.get(F.col(gaps), F.floor(i / 64).cast("int")), i % 64), F.lit(1)) == 1)
    columns = [F.when(keep.isNull(), F.col(text)).otherwise(F.array_join(kept, "\n")).alias(text) if c == text
               else F.col(c) for c in docs.columns]
    if counts:
        gone = F.aggregate(F.map_values(keep), F.lit(0).cast("long"), lambda n, bits: n + 64 - F.bit_count(bits))
        columns += [F.size(_lines(F.col(text))).cast("long").alias(counts[0]),
                    F.coalesce(gone, F.lit(0)).cast("long").alias(counts[1])]
    return rows.select(columns)


def document_line_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document of ``documents``: its lines, how many of them other documents repeat, and a digest of the rest."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    kept = drop_repeated_lines(docs, counts=("n_lines", "n_dropped"))
    return kept.select("doc_id", "n_lines", "n_dropped",
                       F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))
