"""Phrases whose words stand together more often than chance would have it, mined per language.

Only the longest windows are counted: each word with the next four of its piece, padded where the piece ends. A phrase
occurs wherever a window starts with it, so Spark's ROLLUP over the words of the windows gives the counts of all
shorter phrases at once. Windows also end where two or three words are too rare for any phrase that holds them; bits
for those that may be frequent are gathered first, in a bitmap of fixed size. Sharing a bit costs time, never results.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from changefeed.llm.frames import stored
from changefeed.llm.shingles import mixed, word_hashes
from changefeed.session import ship_package
from changefeed.sources.tables import read_table

LONGEST = 5
MIN_COUNT = 100
TOP = 2000
UNKNOWN_LANG = "und"
CHUNK_BYTES = 2_000_000
BLOCK_WINDOWS = 200_000
KEY_BITS = 40
FILTER_BITS = 28

PIECE_END = np.isin(np.arange(256), [*b".,;:!?", *range(0x0A, 0x0E)])
BETWEEN_WORDS = PIECE_END | np.isin(np.arange(256), [*b" \t"])
WORDS = [f"w{i}" for i in range(1, LONGEST + 1)]


def _cut_out(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> pa.StringArray:
    """The strings ``data[start:end]``, each without its last byte, the space after a word; empty if nothing is left."""
    length = np.maximum(end - start - 1, 0)
    offsets = np.zeros(len(start) + 1, np.int32)
    np.cumsum(length, out=offsets[1:])
    taken = np.repeat(start - offsets[:-1], length) + np.arange(offsets[-1])
    return pa.StringArray.from_buffers(len(start), pa.py_buffer(offsets), pa.py_buffer(data[taken]))


def tidy_words(texts: list[str]) -> tuple[np.ndarray, ...]:
    """The words of some texts with one space after each, and per word its text, its hash and the end of its piece."""
    data = np.frombuffer("\n".join([*texts, ""]).encode("utf-8", "replace").lower(), np.uint8)
    between = BETWEEN_WORDS[data]
    ends = np.flatnonzero(between[1:] & ~between[:-1]) + 1
    keep = ~between
    keep[ends] = True
    tidy = np.where(between, 0x20, data)[keep].astype(np.uint8)
    piece = np.cumsum(PIECE_END[data])[ends - 1]
    starts = np.cumsum([0] + [len(t.encode("utf-8", "replace")) + 1 for t in texts])
    return (tidy, np.searchsorted(starts, ends, side="right") - 1, word_hashes(tidy.tobytes()),
            np.searchsorted(piece, piece, side="right"))


def run_keys(words: np.ndarray, stop: np.ndarray, length: int) -> np.ndarray:
    """A key of the ``length`` words from each word on; -1 where the piece ends before."""
    run, n = words, len(words)
    for k in range(1, length):
        run = mixed(run * np.uint64(3) + np.append(words[k:], np.zeros(min(k, n), np.uint64)))
    return np.where(np.arange(length, n + length) <= stop, (run >> np.uint64(64 - KEY_BITS)).astype(np.int64), -1)


def _marked(bitmap: np.ndarray, keys: np.ndarray) -> np.ndarray:
    bit = keys % (1 << FILTER_BITS)
    return (bitmap[bit >> 3] >> (bit & 7) & 1).astype(bool) & (keys >= 0)


def _chunks(batch: pa.RecordBatch) -> Iterator[tuple[slice, list[str]]]:
    """A batch's texts in runs of about ``CHUNK_BYTES``, each text whole."""
    texts = [x or "" for x in batch["text"].to_pylist()]
    chunk = np.cumsum([len(t) for t in texts]) // CHUNK_BYTES
    for part in np.unique(chunk):
        rows = slice(*np.searchsorted(chunk, [part, part + 1]))
        yield rows, texts[rows]


def frequent_runs(docs: DataFrame, text: str, min_count: int) -> np.ndarray:
    """A bitmap over the keys of one to three words, set for all that occur ``min_count`` times in any languages."""
    pairs = _frequent_keys(docs, text, min_count, lambda words, stop: np.concatenate(
        [run_keys(words, stop, length) for length in (1, 2)]))
    shared = docs.sparkSession.sparkContext.broadcast(pairs)

    def triples(words: np.ndarray, stop: np.ndarray) -> np.ndarray:
        pair = np.append(_marked(shared.value, run_keys(words, stop, 2)), False)
        return run_keys(words, stop, 3)[pair[:-1] & pair[1:]]

    return pairs | _frequent_keys(docs, text, min_count, triples)


def _frequent_keys(docs: DataFrame, text: str, min_count: int, keys_of: Callable) -> np.ndarray:
    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, texts in _chunks(batch):
                found, n = np.unique(keys_of(*tidy_words(texts)[2:]), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(n)], ["key", "n"])

    counted = docs.select(F.col(text).alias("text")).mapInArrow(keys, "key long, n long").repartition("key")
    bit = F.col("key") % (1 << FILTER_BITS)
    often = counted.groupBy("key").agg(F.sum("n").alias("n")).where((F.col("n") >= min_count) & (F.col("key") >= 0))
    blocks = often.groupBy(F.shiftright(bit, 15).alias("block")).agg(F.bitmap_construct_agg(bit % (1 << 15)).alias("bits"))
    bitmap = np.zeros((1 << FILTER_BITS - 15, 4096), np.uint8)
    for row in blocks.toLocalIterator():
        bitmap[row["block"]] = np.frombuffer(row["bits"], np.uint8)
    return bitmap.reshape(-1)


def text_windows(texts: list[str], langs: np.ndarray, bitmap: np.ndarray) -> Iterator[tuple]:
    """Different windows of some texts as columns: language code, up to five words, occurrences.

    A rare word gives an empty window, which counts as a word of its language only.
    """
    tidy, text, words, stop = tidy_words(texts)
    n = len(words)
    edge = np.concatenate([[0], np.flatnonzero(tidy == 0x20) + 1])
    reach, pair, triple = (_marked(bitmap, run_keys(words, stop, k)) for k in (1, 2, 3))
    # Whether a window goes on from its first word, and from each later one.
    first_step, later_step = pair, np.append(triple, np.zeros(LONGEST, bool))
    length, window, words = reach.astype(np.int64), langs[text].astype(np.uint64), np.append(words, np.zeros(LONGEST, np.uint64))
    for k in range(LONGEST):
        window = mixed(window * np.uint64(3) + np.where(reach, words[k:k + n], 0).astype(np.uint64))
        reach = reach & (later_step[k - 1:k - 1 + n] if k else first_step)
        length += reach & (k + 1 < LONGEST)
    _, first, count = np.unique(window, return_index=True, return_counts=True)
    for i in range(0, len(first), BLOCK_WINDOWS):
        f = first[i:i + BLOCK_WINDOWS]
        bounds = [edge[f + np.minimum(k, length[f])] for k in range(LONGEST + 1)]
        yield langs[text[f]], *(_cut_out(tidy, a, b) for a, b in zip(bounds, bounds[1:], strict=False)), count[i:i + BLOCK_WINDOWS]


def longest_windows(docs: DataFrame, text: str, lang: str, min_count: int) -> DataFrame:
    """``(lang, w1, ..., w5, n)``: the windows of all texts, summed up within small groups of texts."""
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(frequent_runs(docs, text, min_count))

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = batch["lang"].dictionary_encode()
            for rows, texts in _chunks(batch):
                for code, *strings, n in text_windows(texts, codes.indices.to_numpy()[rows], shared.value):
                    yield pa.RecordBatch.from_arrays([codes.dictionary.take(pa.array(code)), *strings, pa.array(n)],
                                                     ["lang", *WORDS, "n"])

    return docs.select(F.coalesce(F.col(lang), F.lit(UNKNOWN_LANG)).alias("lang"), F.col(text).alias("text")).mapInArrow(
        windows, f"lang string, {', '.join(f'{w} string' for w in WORDS)}, n long")


def phrase_counts(windows: DataFrame, min_count: int) -> DataFrame:
    """``(lang, phrase, length, f)`` of phrases found often enough; length 0 has the number of words per language."""
    summed = windows.groupBy("lang", *WORDS).agg(F.sum("n").alias("n"))
    # The grouping id has one bit, from the right, for each word that is summed over.
    length = LONGEST - F.bit_count(F.grouping_id())
    rolled = summed.rollup("lang", *WORDS).agg(F.sum("n").alias("f"), length.cast("int").alias("length")).where(
        "length >= 0")
    last = F.get(F.array(*WORDS), F.col("length") - 1)
    return rolled.where((F.col("length") == 0) | ((last != "") & (F.col("f") >= min_count))).select(
        "lang", F.concat_ws(" ", *WORDS).alias("phrase"), "length", "f")


def collocations(docs: DataFrame, text: str = "text", lang: str = "lang", min_count: int = MIN_COUNT,
                 top: int = TOP) -> DataFrame:
    """The ``top`` phrases of two to five words per language: ``(lang, rank, phrase, a, l, r, n, score)``.

    ``a`` counts the phrase, at least ``min_count`` times found, ``n`` all words. The phrase is cut in two where that
    explains it best; ``l`` and ``r`` count the parts and ``score`` is a thousand times the ratio of ``a`` to what the
    parts would give by chance, rounded down. Phrases found only inside one longer phrase are left out. A-Z compare in
    lower case; phrases do not run over punctuation or line ends. Null texts have no words, a null language is ``und``.
    Repeated rows count each time.
    """
    counts = stored(phrase_counts(longest_windows(docs, text, lang, min_count), min_count), "phrase-counts")
    totals = counts.where("length = 0").select("lang", F.col("f").alias("n"))
    known = counts.where("length > 0").select("lang", "phrase", "f")
    candidates = counts.where("length > 1").withColumn("words", F.split("phrase", " "))

    shorter = candidates.where("length > 2").select("lang", F.col("f").alias("a"), F.explode(F.array(
        F.array_join(F.expr("slice(words, 1, length - 1)"), " "),
        F.array_join(F.expr("slice(words, 2, length - 1)"), " "))).alias("phrase")).distinct()
    # A phrase inside a longer one of the same count is also inside one that is a single word longer.
    whole = candidates.withColumnRenamed("f", "a").join(shorter, ["lang", "phrase", "a"], "left_anti")

    cuts = whole.select("lang", "phrase", "a", "words", "length", F.explode(F.expr("sequence(1, length - 1)")).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", F.array_join(F.expr("slice(words, 1, k)"), " ").alias("left"),
                       F.array_join(F.expr("slice(words, k + 1, length - k)"), " ").alias("right"))
    parts = cuts.join(known.toDF("lang", "left", "l"), ["lang", "left"]).join(
        known.toDF("lang", "right", "r"), ["lang", "right"]).join(totals, "lang")
    exact = {c: F.col(c).cast("decimal(18,0)") for c in "anlr"}
    parts = parts.select("lang", "phrase", "a", "n", "k", "l", "r", (F.lit(1000) * F.col("a")).cast("decimal(18,0)").alias(
        "a1000"), (exact["l"] * exact["r"]).alias("chance"), exact["n"].alias("words"))
    scored = parts.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct(
        F.expr("(a1000 * words) div chance").alias("score"), "k", "l", "r")).alias("cut"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase"))
    return scored.withColumn("rank", rank.cast("long")).where(F.col("rank") <= top).select(
        "lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The strongest collocations of each language of ``documents``."""
    return collocations(read_table(spark, tables_dir, "documents"))
