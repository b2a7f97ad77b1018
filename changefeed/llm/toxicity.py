"""Toxicity scores from a linear classifier over character n-grams, scaled by naive Bayes log-count ratios.

Each text is the set of its character n-grams, hashed to a fixed number of buckets. A bucket's weight is its log-count
ratio (how much more often toxic texts hold it than clean ones) times a factor that logistic regression learns. Only
buckets whose counts differ by far more than chance take part, so that long clean texts gather no noise.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changefeed.llm.frames import stored
from changefeed.session import ship_package
from changefeed.sources.tables import read_table

NGRAMS = (4, 5, 6)
BUCKET_BITS = 20
MIN_Z = 5.0
MAX_SAMPLE_PER_CLASS = 9000
THRESHOLD = 0.7
ROUNDS, STEP, SHRINKAGE = 200, 0.05, 1.0
SAMPLE_TASKS = 12
BLOCK_HITS = 1 << 18


@dataclass(frozen=True)
class ToxicityModel:
    """Buckets with a weight, in ascending order, their weights, and the score's offset (all in log-odds)."""

    buckets: np.ndarray
    weights: np.ndarray
    bias: float


def ngram_buckets(text: str) -> Iterator[np.ndarray]:
    """The bucket of every n-gram of a text, in lower case and between two spaces; one array for each n."""
    chars = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "replace"), np.uint32).astype(np.uint64)
    rolling = np.zeros(len(chars), np.uint64)
    for n in range(1, min(max(NGRAMS), len(chars)) + 1):
        rolling = rolling[:len(chars) - n + 1] * np.uint64(0x100000001B3) + chars[n - 1:]
        if n in NGRAMS:
            yield ((rolling * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)


class HitFinder:
    """Finds which of the given buckets a text holds, as positions in their list."""

    def __init__(self, buckets: np.ndarray):
        self.place = np.full(1 << BUCKET_BITS, -1, np.int32)
        self.place[buckets] = np.arange(len(buckets), dtype=np.int32)

    def __call__(self, text: str | None) -> np.ndarray:
        found = [places[places >= 0] for places in (self.place[b] for b in ngram_buckets(text or ""))]
        return np.unique(np.concatenate(found)) if found else np.zeros(0, np.int32)


def _sum_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per task one row: for each bucket, the toxic and the clean texts that hold it."""
    counts, seen = np.zeros((2, 1 << BUCKET_BITS), np.int32), np.zeros(1 << BUCKET_BITS, np.bool_)
    texts = [0, 0]
    for batch in batches:
        for text, toxic in zip(batch["text"].to_pylist(), batch["toxic"].to_pylist(), strict=True):
            for buckets in ngram_buckets(text or ""):
                seen[buckets] = True
            held = np.flatnonzero(seen)
            counts[1 - toxic, held] += 1
            texts[1 - toxic] += 1
            seen[held] = False
    yield pa.RecordBatch.from_pydict({"toxic": [texts[0]], "clean": [texts[1]], "counts": [counts.tobytes()]})


def _fit(hits: np.ndarray, lengths: np.ndarray, toxic: np.ndarray, shares: np.ndarray,
         ratios: np.ndarray) -> tuple[np.ndarray, float]:
    """Logistic regression on the ratios of each text's buckets, by full-batch Adam with an L2 penalty.

    ``hits`` lists the buckets of all texts end to end. They are gone through in blocks, so that the driver needs
    little more memory than the list itself. ``shares`` is each text's part in the loss.
    """
    ends = np.append(0, np.cumsum(lengths))
    edges = np.unique(np.append(np.searchsorted(ends, np.arange(0, ends[-1], BLOCK_HITS)), len(lengths)))
    params = np.zeros(len(ratios) + 1)
    mean, square = np.zeros_like(params), np.zeros_like(params)
    for k in range(1, ROUNDS + 1):
        weights, slope = params[:-1] * ratios, np.zeros_like(params)
        for i, j in zip([0, *edges], edges, strict=False):
            col, logit, full = hits[ends[i]:ends[j]], np.full(j - i, params[-1]), lengths[i:j] > 0
            if len(col):
                logit[full] += np.add.reduceat(weights[col], ends[i:j][full] - ends[i])
            error = (1 / (1 + np.exp(-logit)) - toxic[i:j]) * shares[i:j]
            slope[:-1] += np.bincount(col, np.repeat(error, lengths[i:j]), len(ratios))
            slope[-1] += error.sum()
        slope[:-1] = slope[:-1] * ratios + SHRINKAGE * params[:-1] / len(toxic)
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        params -= STEP * np.sqrt(1 - 0.99**k) / (1 - 0.9**k) * mean / (np.sqrt(square) + 1e-9)
    return params[:-1] * ratios, float(params[-1])


def labelled_sample(docs: DataFrame, labels: DataFrame, max_per_class: int = MAX_SAMPLE_PER_CLASS) -> DataFrame:
    """``(text, toxic, weight)`` of at most ``max_per_class`` labelled documents of each class, chosen by a hash of the id.

    ``weight`` is the number of labels that a text stands for, so that the classes keep their balance however large
    they are. Labels other than 0 and 1 and labels without a document are left out.
    """
    def pick(label: int) -> DataFrame:
        own = labels.where(F.col("toxic") == label)
        weight = own.agg(F.greatest(F.count("*") / max_per_class, F.lit(1.0)).alias("weight"))
        return own.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_per_class).crossJoin(F.broadcast(weight)).select(
            F.col("doc_id").alias("label_id"), F.lit(label).alias("toxic"), "weight")

    picked = F.broadcast(pick(0).union(pick(1)))
    return docs.join(picked, docs["doc_id"] == picked["label_id"]).select("text", "toxic", "weight")


def fit_toxicity(sample: DataFrame) -> ToxicityModel:
    """Train on ``(text, toxic)``, a bounded sample, in which a column ``weight`` may say how much each text counts.

    Counts are summed per task. Without both classes the model knows no n-gram, and scores the share of toxic texts
    (one half for an empty sample).
    """
    ship_package(sample.sparkSession)
    spread = (sample if "weight" in sample.columns else sample.withColumn("weight", F.lit(1.0))).repartition(SAMPLE_TASKS)
    counts, texts = np.zeros((2, 1 << BUCKET_BITS)), np.zeros(2)
    for part in spread.mapInArrow(_sum_counts, "toxic long, clean long, counts binary").toLocalIterator():
        counts += np.frombuffer(part["counts"], np.int32).reshape(2, -1)
        texts += part["toxic"], part["clean"]
    if not texts.all():
        return ToxicityModel(np.zeros(0, np.int64), np.zeros(0), float(np.log((texts[0] + 1) / (texts[1] + 1))))
    share = counts.sum(axis=0) / texts.sum()
    spread_of = np.sqrt(np.maximum(share * (1 - share), 1e-12) * (1 / texts).sum())
    buckets = np.flatnonzero(np.abs(counts[0] / texts[0] - counts[1] / texts[1]) >= MIN_Z * spread_of)
    toxic_share, clean_share = (counts[:, buckets] + 1) / (texts[:, None] + 2)
    ratios = np.log(toxic_share / clean_share)

    def find_hits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = HitFinder(buckets)
        for batch in batches:
            hits = [finder(text).astype(np.int32).tobytes() for text in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_pydict({"toxic": batch["toxic"], "weight": batch["weight"],
                                              "hits": pa.array(hits, pa.binary())})

    # The hits of all texts are held once, and come in task by task.
    hits, rows = bytearray(), []
    for row in stored(spread.mapInArrow(find_hits, "toxic int, weight double, hits binary"), "ngram-hits").toLocalIterator():
        rows.append((row["toxic"], row["weight"], len(row["hits"]) // 4))
        hits += row["hits"]
    toxic, weight, lengths = (np.array(column) for column in zip(*rows, strict=True))
    weights, bias = _fit(np.frombuffer(hits, np.int32), lengths, toxic, weight / weight.sum(), ratios)
    return ToxicityModel(buckets, weights, bias)


def toxicity_score(text: Column, model: ToxicityModel, spark: SparkSession) -> Column:
    """Probability from 0 to 1 that a text is toxic; null and empty texts get the model's offset alone."""
    ship_package(spark)
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        model = shared.value
        finder = HitFinder(model.buckets)
        for batch in batches:
            logits = np.array([model.weights[finder(text)].sum() + model.bias for text in batch])
            yield pd.Series(1 / (1 + np.exp(-np.clip(logits, -500, 500))))

    return score(text)


def held_out(doc_id: Column) -> Column:
    """One document in three, whose label is never learnt from."""
    return F.crc32(doc_id.cast("string")) % 3 == 1


def model_for(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """A model trained on the labelled documents that are not held out."""
    return fit_toxicity(labelled_sample(docs, labels.where(~held_out(F.col("doc_id")))))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document of ``documents``: whether it is held out from training, its score and the verdict."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    model = model_for(docs, read_table(spark, tables_dir, "labels"))
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                         toxicity_score(F.col("text"), model, spark).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
