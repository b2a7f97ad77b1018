"""The corpus pipeline: from raw documents to a mixed training corpus.

Each stage takes the session, the documents that the stage before kept, and the folder of tables, and returns the
documents it keeps with the columns they came with. The last stage returns each document as often as the mix takes it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changefeed.llm import decontaminate, mixing, near_duplicates, secret_scan, toxicity
from changefeed.llm.frames import free_name, stored
from changefeed.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep documents whose toxicity score is below the threshold."""
    model = toxicity.model_for(docs, read_table(spark, tables_dir, "labels"))
    score = free_name(docs, "toxicity")
    scored = docs.withColumn(score, toxicity.toxicity_score(F.col("text"), model, spark))
    return scored.where(F.col(score) < toxicity.THRESHOLD).drop(score)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document, the one with the smallest id, of each group of near duplicates.

    Rows are told apart by id and text together: of rows that repeat both, one is kept, and rows that repeat an id
    with another text are judged by their own text. Rows without an id are kept.
    """
    key = free_name(docs, "row_key")
    keyed = docs.withColumn(key, F.when(F.col("doc_id").isNotNull(), F.xxhash64("doc_id", "text")))
    rows = keyed.where(F.col(key).isNotNull()).groupBy(key).agg(F.min("doc_id").alias("own_id"), F.count("*").alias("n"))
    groups = near_duplicates.near_duplicate_groups(keyed, key).select(F.col("doc_id").alias(key), "component_id").distinct()
    kept = groups.join(rows, key).groupBy("component_id").agg(F.min(F.struct("own_id", key, "n")).alias("best")).select("best.*")
    kept = stored(kept.select(key, "n"), "kept-rows")
    repeated = keyed.join(kept.where("n > 1"), key, "left_semi").dropDuplicates([key])
    return (keyed.where(F.col(key).isNull()).union(keyed.join(kept.where("n = 1"), key, "left_semi").select(keyed.columns))
            .union(repeated.select(keyed.columns)).drop(key))


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep documents of which less than a twentieth lies in passages of benchmark items."""
    return decontaminate.drop_contaminated(docs, read_table(spark, tables_dir, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep every document, with secrets in its text replaced by a mark."""
    redacted = secret_scan.redact_secrets(docs)
    return redacted.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else redacted


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The training corpus: documents repeated or left out so that sources have their target weights."""
    return mixing.mix_sources(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("secret scan", redact_secrets),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, each reading what the one before wrote to the shared checkpoint folder."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
