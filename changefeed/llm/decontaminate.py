"""Benchmark decontamination: find passages of test items in training documents and remove them.

The items' word windows form a set that is broadcast after a check of its size. Every document is read once;
the hash of each of its word windows is looked up in that set, and a hit counts only after the words themselves
compare equal. All of it is built-in DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changefeed.llm.frames import bind
from changefeed.sources.tables import read_table

WINDOW_WORDS = 13
MAX_BROADCAST_BYTES = 128 << 20

# A word is a run of digits, ASCII letters and non-ASCII characters; everything else separates words.
# The separators are spelled out one by one: Java looks single characters up in a table, which is many times faster
# than testing each character against ranges.
SEPARATORS = "".join(f"\\x{code:02X}" for code in range(128) if not chr(code).isalnum())
WORD = f"[^{SEPARATORS}]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words_of(text: Column) -> Column:
    """The words of a text with A-Z in lower case; an empty array for null."""
    return F.coalesce(F.regexp_extract_all(F.translate(text, UPPER, LOWER), F.lit(WORD), F.lit(0)),
                      F.array().cast("array<string>"))


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def window_keys(words: Column, lengths: list[int]) -> Column:
    """For each length in turn, one hash per word position: of the window of that length starting there.

    Hashes of 1, 2, 4 and 8 words are built by doubling; a window of any other length is the hash of the two
    such blocks that cover it. Positions too near the end for a whole window get the hash of less, which no
    whole window has.
    """
    def pairs(level: Column, step: int) -> Column:
        return F.transform(level, lambda x, i: F.xxhash64(x, F.get(level, i + F.lit(step))))

    def keys(levels: dict[int, Column]) -> Column:
        def of(length: int) -> Column:
            block = max(n for n in levels if n <= length)
            return F.transform(levels[block], lambda x, i: F.xxhash64(
                F.lit(length), x, F.get(levels[block], i + F.lit(length - block))))
        return F.flatten(F.array(*[of(n) for n in lengths]))

    def build(levels: dict[int, Column]) -> Column:
        widest = max(levels)
        if widest * 2 > max(lengths):
            return keys(levels)
        return bind(pairs(levels[widest], widest), lambda wider: build({**levels, widest * 2: wider}))

    return bind(F.transform(words, lambda w: F.xxhash64(w)), lambda single: build({1: single}))


def item_windows(items: DataFrame, item_id: str = "item_id", text: str = "text",
                 window_words: int = WINDOW_WORDS) -> DataFrame:
    """``(window_id, length, window, item_ids)``: each distinct window of the items and the items that hold it.

    An item of fewer than ``window_words`` words is one window; an item without words has none.
    """
    words = items.select(F.col(item_id).cast("string").alias("item_id"), words_of(F.col(text)).alias("words"))
    words = words.where(F.size("words") > 0).withColumn("length", F.least(F.size("words"), F.lit(window_words)))
    starts = F.explode(F.sequence(F.lit(1), F.size("words") - F.col("length") + 1))
    windows = words.select("item_id", "words", "length", starts.alias("start"))
    return (windows.select("item_id", "length", F.slice("words", F.col("start"), F.col("length")).alias("window"))
            .groupBy("length", "window").agg(F.collect_set("item_id").alias("item_ids"))
            .withColumn("window_id", F.xxhash64("window")))


def find_contamination(docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", text: str = "text",
                       item_id: str = "item_id", item_text: str = "text", window_words: int = WINDOW_WORDS,
                       max_broadcast_bytes: int = MAX_BROADCAST_BYTES) -> DataFrame:
    """Documents that hold a window of an item: ``(doc_id, text_hash, hit_words, item_ids)``.

    ``hit_words`` are the sorted positions (from 0) of the words inside any occurrence, ``item_ids`` the sorted
    ids of the items concerned. Rows that repeat an id and a text give one row; an id repeated with another text
    gives a row of its own; documents without a hit, with null or empty text give none. An item with a null id
    marks words but is not listed. A window set above ``max_broadcast_bytes`` is joined by shuffle instead.
    """
    windows = item_windows(items, item_id, item_text, window_words)
    size = windows.agg(F.collect_set("length").alias("lengths"),
                       F.sum(F.length(F.array_join("window", " ")) * 2 + 100
                             + F.size("item_ids") * 40).alias("bytes")).first()
    lengths = sorted(size["lengths"])
    id_type = docs.schema[doc_id].dataType
    if not lengths:
        return docs.sparkSession.createDataFrame([], "text_hash long, hit_words array<int>, item_ids array<string>"
                                                 ).select(F.lit(None).cast(id_type).alias("doc_id"), "*")
    key = F.get(window_keys(F.col("window"), lengths),
                (F.array_position(F.lit(lengths), F.col("length")).cast("int") - 1) * F.col("length"))
    windows = windows.withColumn("key", key)
    if size["bytes"] <= max_broadcast_bytes:
        windows = F.broadcast(windows)

    tokens = docs.select(F.col(doc_id).alias("doc_id"), F.xxhash64(text).alias("text_hash"),
                         words_of(F.col(text)).alias("words"))
    keyed = tokens.select("*", window_keys(F.col("words"), lengths).alias("keys"))
    # The outer form keeps Spark from adding a filter on the keys, which would compute words and keys a second time.
    looked_up = keyed.select("doc_id", "text_hash", "words", F.posexplode_outer("keys").alias("at", "key"))
    start = F.col("at") % F.size("words")
    hits = (looked_up.join(windows, "key")
            .where(F.slice("words", start + 1, F.col("length")) == F.col("window"))
            .select("doc_id", "text_hash", start.alias("start"), "length", "item_ids"))
    covered = F.flatten(F.transform("spans", lambda s: F.sequence(s["start"], s["start"] + s["length"] - 1)))
    return (hits.groupBy("doc_id", "text_hash")
            .agg(F.collect_set(F.struct("start", "length")).alias("spans"),
                 F.collect_set("item_ids").alias("item_ids"))
            .select("doc_id", "text_hash", F.array_sort(F.array_distinct(covered)).alias("hit_words"),
                    F.array_sort(F.array_distinct(F.flatten("item_ids"))).alias("item_ids")))


def is_contaminated(n_hit: Column, n_words: Column) -> Column:
    """At least one word in twenty lies inside an item's window."""
    return (n_hit > 0) & (20 * n_hit >= n_words)


def _with_hits(docs: DataFrame, items: DataFrame, doc_id: str, text: str) -> tuple[DataFrame, Column]:
    """Every row of ``docs`` as struct ``row`` beside its hits, and the condition that rejects it."""
    found = find_contamination(docs, items, doc_id, text).withColumnsRenamed(
        {"doc_id": "hit_id", "text_hash": "hit_hash"})
    rows = docs.select(F.struct("*").alias("row"), F.col(doc_id).alias("id"), F.xxhash64(text).alias("hash"),
                       word_count(F.col(text)).alias("n_words"))
    joined = rows.join(found, F.col("id").eqNullSafe(F.col("hit_id")) & (F.col("hash") == F.col("hit_hash")), "left")
    return joined, F.coalesce(is_contaminated(F.size("hit_words"), F.col("n_words")), F.lit(False))


def drop_contaminated(docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs`` that are not contaminated, unchanged."""
    joined, bad = _with_hits(docs, items, doc_id, text)
    return joined.where(~bad).select("row.*")


def cut_contaminated_spans(docs: DataFrame, items: DataFrame, doc_id: str = "doc_id",
                           text: str = "text") -> DataFrame:
    """All rows of ``docs``; the words inside an item's window are cut from contaminated texts."""
    joined, bad = _with_hits(docs, items, doc_id, text)
    body = F.col("row")[text]
    pieces = F.regexp_extract_all(body, F.lit(f"{WORD}|[{SEPARATORS}]+"), F.lit(0))
    first_word = F.when(body.rlike(f"^{WORD}"), 0).otherwise(1)
    kept = F.filter(pieces, lambda piece, i: ((i - first_word) % 2 != 0)
                    | ~F.array_contains("hit_words", F.floor((i - first_word) / 2).cast("int")))
    return joined.select(F.col("row").withField(text, F.when(bad, F.array_join(kept, "")).otherwise(body))
                         .alias("row")).select("row.*")


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document of ``documents``: its words, those inside a window of a ``benchmark`` item, and the verdict.

    Null and empty texts have no words and are clean.
    """
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = find_contamination(docs, read_table(spark, tables_dir, "benchmark"))
    found = found.withColumnsRenamed({"doc_id": "hit_id", "text_hash": "hit_hash"})
    counted = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), word_count(F.col("text")).alias("n_words"))
    n_hit = F.coalesce(F.size("hit_words"), F.lit(0)).cast("long")
    items = F.coalesce("item_ids", F.array().cast("array<string>"))
    joined = counted.join(found, F.col("doc_id").eqNullSafe(F.col("hit_id"))
                          & (F.col("text_hash") == F.col("hit_hash")), "left")
    return joined.select(
        "doc_id", "n_words", F.when(F.col("hit_words").isNull(), 0).otherwise(n_hit).cast("long").alias("n_hit"),
        F.size(items).cast("long").alias("n_items"), F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
        F.coalesce(is_contaminated(n_hit, F.col("n_words")), F.lit(False)).alias("contaminated"))
