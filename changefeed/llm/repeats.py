"""Removal of passages that repeat, within a document or across documents.

A passage repeats when a window of its words also starts earlier in the corpus. Comparing every window with every
other would shuffle a hash per word. Instead each window is represented by an anchor, the least hash among its short
phrases: equal windows have equal anchors, and neighbouring windows mostly share theirs. Only windows whose anchor
recurs are then compared with each other.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changefeed.llm.frames import stored
from changefeed.llm.shingles import distinct, run_hashes, word_hashes
from changefeed.session import ship_package
from changefeed.sources.tables import read_table

WINDOW_WORDS = 20
PHRASE_WORDS = 5


def windows(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """For each window of a text, by start: its hash, and its anchor."""
    words = word_hashes(data)
    least, width, target = run_hashes(words, PHRASE_WORDS), 1, WINDOW_WORDS - PHRASE_WORDS + 1
    while width < target:
        step = min(width, target - width)
        least, width = np.minimum(least[:-step], least[step:]), width + step
    found = run_hashes(words, WINDOW_WORDS)
    return found, least[:len(found)]


def repeated_inside(found: np.ndarray) -> np.ndarray:
    """Which windows also start earlier in the same text."""
    order = np.argsort(found, kind="stable")
    again = np.zeros(len(found), np.bool_)
    again[order[1:]] = found[order[1:]] == found[order[:-1]]
    return again


def anchors(data: bytes) -> np.ndarray:
    """The anchors of a text's windows; those of windows that repeat inside it are listed twice."""
    found, least = windows(data)
    return np.concatenate([distinct(least), distinct(least[repeated_inside(found)])])


def _encoded(batch: pa.RecordBatch) -> Iterator[bytes]:
    return ((text.as_py() or "").encode("utf-8", "replace") for text in batch["text"])


def _int64(values: list[np.ndarray]) -> pa.Array:
    return pa.array([v.view(np.int64) for v in values], pa.list_(pa.int64()))


def _list_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.RecordBatch.from_arrays([batch["id"], _int64([anchors(d) for d in _encoded(batch)])],
                                         ["id", "anchors"])


def _members(values: np.ndarray, listed: pa.Scalar) -> np.ndarray:
    """Which of the values are in a list column's cell."""
    known = np.zeros(0, np.uint64) if not listed.is_valid else np.sort(listed.values.to_numpy().view(np.uint64))
    if not len(known):
        return np.zeros(len(values), np.bool_)
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values


def _list_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct windows, per document, whose anchor recurs."""
    for batch in batches:
        rows = []
        for data, recurring in zip(_encoded(batch), batch["recurring"], strict=True):
            found, least = windows(data) if recurring.is_valid else (np.zeros(0, np.uint64),) * 2
            rows.append(distinct(found[_members(least, recurring)]))
        ids = pa.array(np.repeat(batch["id"].to_numpy(zero_copy_only=False), [len(r) for r in rows]), pa.int64())
        yield pa.RecordBatch.from_arrays([ids, pa.array(np.concatenate([*rows, np.zeros(0, np.uint64)]).view(np.int64))],
                                         ["id", "window"])


def _cut(data: bytes, recurring: pa.Scalar, first: pa.Scalar) -> tuple[int, int, bytes]:
    words = data.split()
    if not recurring.is_valid:
        return len(words), 0, b" ".join(words)
    found, least = windows(data)
    repeats = _members(least, recurring) & (~_members(found, first) | repeated_inside(found))
    edges = np.zeros(len(words) + 1, np.int64)
    starts = np.flatnonzero(repeats)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + WINDOW_WORDS, -1)
    keep = np.cumsum(edges[:-1]) == 0
    return len(words), int((~keep).sum()), b" ".join(compress(words, keep))


def _cut_repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [_cut(*row) for row in zip(_encoded(batch), batch["recurring"], batch["first"], strict=True)]
        n_words, n_removed, kept = zip(*rows, strict=True) if rows else ([], [], [])
        yield pa.RecordBatch.from_arrays(
            [batch["id"], pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()),
             pa.array([k.decode() for k in kept], pa.string())], ["id", "n_words", "n_removed", "kept"])


def cut_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(doc_id, n_words, n_removed, kept)`` per row: the text without words covered by a repeating window.

    A window of 20 words repeats if the same words also start earlier: in a document with a smaller id, or earlier in
    the same one. Words are separated by ASCII white space; ``kept`` joins those left by one space. Null and empty
    texts have no words. Texts under 20 words and rows with a null id keep all. Rows that repeat an id do not count
    as earlier than each other.
    """
    ship_package(docs.sparkSession)
    texts = docs.select(F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text"))
    listed = texts.where("id IS NOT NULL").mapInArrow(_list_anchors, "id long, anchors array<long>")
    pairs = stored(listed, "anchors").select("id", F.explode("anchors").alias("anchor"))
    shared = pairs.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor")
    recurring = stored(pairs.join(shared, "anchor").groupBy("id").agg(F.collect_set("anchor").alias("recurring")),
                       "recurring-anchors")

    marked = texts.join(recurring, "id", "left")
    first = (marked.mapInArrow(_list_windows, "id long, window long").groupBy("window").agg(F.min("id").alias("id"))
             .groupBy("id").agg(F.collect_list("window").alias("first")))
    cut = marked.join(first, "id", "left").select("id", "text", "recurring", "first").mapInArrow(
        _cut_repeats, "id long, n_words long, n_removed long, kept string")
    return cut.withColumnRenamed("id", "doc_id")


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document of ``documents``: its words, those removed as repeats, and a digest of the text that is left."""
    cut = cut_repeats(read_table(spark, tables_dir, "documents"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
