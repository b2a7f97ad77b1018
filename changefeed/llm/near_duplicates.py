"""Near duplicates by a parity-sketch join on word shingles.

A document's shingles are dealt into parts, and the hashes in each part are combined by XOR. One shingle changes one
part, so two sketches differ in no more parts than their sets differ in shingles: documents similar enough agree in
some part. Parts are joined within bands of set size. Candidates are then compared by a sketch of single parity bits,
whose Hamming distance is also a lower bound of the difference, and at last by their whole texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changefeed.llm.components import connected_components
from changefeed.llm.frames import stored
from changefeed.llm.shingles import mixed, shingle_set
from changefeed.session import ship_package
from changefeed.sources.tables import read_table

SHINGLE_WORDS = 5
BAND = np.log(4 / 3)
PARTS = 32
SKETCH_BITS = 2048
BLOCK_ROWS = 1000
LIKELY = 0.85


def linked(common: int, size_a: int, size_b: int) -> bool:
    """Jaccard similarity of 0.75 or more."""
    return 100 * common >= 75 * (size_a + size_b - common)


def size_band(n_shingles: np.ndarray | int) -> np.ndarray:
    """Linked sets lie in the same band or in adjacent ones."""
    return (np.log(n_shingles) / BAND + 1e-9).astype(np.int64)


def part_sums(shingles: np.ndarray, band: int) -> np.ndarray:
    """The XOR of each of ``PARTS`` parts of a set, as dealt in a size band; 0 for an empty part.

    Linked sets differ in at most a seventh of their summed sizes, and there are half as many parts again as shingles
    that may differ. Small sets have fewer parts than ``PARTS`` and are dealt out again with another seed until they
    fill it; of large sets ``PARTS`` parts are enough: sets at the threshold agree in each with a chance of 0.44,
    hence in none with one of 1 in 100 million.
    """
    parts = int(np.exp((band + 1) * BAND) * 3 / 7) + 1
    sums = []
    for seed in range(-(-PARTS // parts)):
        hashes = mixed(shingles + np.uint64((band << 20) + seed + 1))
        part = hashes % np.uint64(parts)
        used = min(parts, PARTS - seed * parts)
        taken = part < used
        sums.append(np.zeros(used, np.uint64))
        np.bitwise_xor.at(sums[-1], part[taken].astype(np.int64), hashes[taken])
    return np.concatenate(sums)


def part_keys(sums: np.ndarray, band: int) -> np.ndarray:
    """Join keys of the parts that are not empty: a hash that ends in the band (8 bits) and the part (6 bits)."""
    keys = (mixed(sums) & ~np.uint64(0x3FFF)) | np.uint64((band & 0xFF) << 6) | np.arange(PARTS, dtype=np.uint64)
    return keys[sums != 0]


def parity_bits(shingles: np.ndarray) -> bytes:
    """A sketch in which each shingle flips one bit."""
    return np.packbits(np.bincount((shingles >> np.uint64(9)) % np.uint64(SKETCH_BITS), minlength=SKETCH_BITS) & 1
                       ).tobytes()


def sketches(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """``(id, n_shingles, set_id, bits, marks, keys)`` per document; ``set_id`` is equal for equal sets.

    ``marks`` are 32 bits of each part, for the set's own size band and then for the next.
    """
    ship_package(docs.sparkSession)

    def sketch(text: str | None) -> tuple:
        s = shingle_set(text, SHINGLE_WORDS)
        if not len(s):
            return 0, 0, b"", b"", b"", np.zeros(0, np.int64)
        own = int(size_band(len(s)))
        sums = [part_sums(s, band) for band in (own, own + 1)]
        keys = np.concatenate([part_keys(sums[0], own), part_keys(sums[1], own + 1)]).view(np.int64)
        return (len(s), int(mixed(s).sum().view(np.int64)), parity_bits(s),
                *((x >> np.uint64(32)).astype(np.uint32).tobytes() for x in sums), keys)

    types = (pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.binary(), pa.list_(pa.int64()))

    def sketch_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = list(zip(*(sketch(text.as_py()) for text in batch["text"]), strict=True)) or [[]] * len(types)
            yield pa.RecordBatch.from_arrays(
                [batch["id"], *(pa.array(c, t) for c, t in zip(columns, types, strict=True))],
                ["id", "n_shingles", "set_id", "bits", "own_marks", "next_marks", "keys"])

    return docs.select(F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text")).mapInArrow(
        sketch_all, "id long, n_shingles long, set_id long, bits binary, own_marks binary, next_marks binary, "
                    "keys array<long>")


def close_pairs(key: int, cross: bool, settled: bool, ids: np.ndarray, slots: np.ndarray, sizes: np.ndarray,
                labels: np.ndarray, bits: np.ndarray, marks: np.ndarray) -> list[tuple[int, int, bool]]:
    """Pairs of a group to compare in full: enough to connect what may be linked, not every pair.

    A pair is judged in the first of the groups that it shares: not where both sets belong to the band below, nor
    where an earlier part agrees. Pairs that are likely linked join their members first, one pair for each, and are
    marked True: other pairs were left out on their account. Pairs near the bound are added wherever their members are
    not joined yet. If the ``labels`` are ``settled``, they alone tell what is joined, and no pair joins others. With
    ``cross``, only pairs of different slots count.
    """
    earlier = marks[:, :key & 0x3F]
    in_band = (size_band(sizes) & 0xFF) == (key >> 6 & 0xFF)
    joined, pairs, unsure = labels.copy(), [], []
    for i in range(len(ids) - 1):
        rest = slice(i + 1, None)
        distance = np.bitwise_count(bits[rest] ^ bits[i]).sum(axis=1, dtype=np.int64)
        most = (sizes[rest] + sizes[i]) / 7
        near = np.flatnonzero((distance <= most) & (in_band[rest] | in_band[i]) & (labels[rest] != labels[i])
                              & ((slots[rest] != slots[i]) | (not cross)))
        near = near[~((earlier[near + i + 1] == earlier[i]) & (earlier[i] != 0)).any(axis=1)]
        # The distance at which sketches lie on average when LIKELY times the bound of shingles differ.
        likely = (distance[near] <= SKETCH_BITS / 2 * -np.expm1(-2 * LIKELY * most[near] / SKETCH_BITS)) & (not settled)
        unsure += [(i, j) for j in near[~likely] + i + 1]
        for j in near[likely] + i + 1:
            if joined[i] != joined[j]:
                joined[joined == joined[j]] = joined[i]
                pairs.append((i, j))
    return [(ids[i], ids[j], True) for i, j in pairs] + [
        (ids[i], ids[j], False) for i, j in unsure if joined[i] != joined[j]]


def candidates(sets: DataFrame, keys: DataFrame | None = None, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """``(a, b, joins)``: ids of sets that share a key and may be linked. Large groups are compared in blocks.

    Pairs were left out where pairs that ``joins`` marks connect their members. If ``sets`` have a ``component``, no
    pair is left out but those within a component. ``keys`` are the only ones to compare, by default all.
    """
    known = [c for c in sets.columns if c == "component"]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ends = batch["ids"].offsets.to_numpy() - batch["ids"].offsets[0].as_py()
            ids, slots, sizes, labels = (batch[c].flatten().to_numpy() for c in ("ids", "slots", "sizes", "labels"))
            bits, marks = (np.frombuffer(b"".join(batch[c].flatten().to_pylist()), t).reshape(len(ids), -1)
                           for c, t in (("bits", np.uint64), ("marks", np.uint32)))
            pairs = [p for key, cross, i, j in zip(batch["key"].to_pylist(), batch["cross"].to_pylist(), ends[:-1],
                                                   ends[1:], strict=True)
                     for p in close_pairs(key, cross, bool(known),
                                          *(x[i:j] for x in (ids, slots, sizes, labels, bits, marks)))]
            a, b, joins = np.array(sorted({(min(p[:2]), max(p[:2]), p[2]) for p in pairs}), np.int64).reshape(-1, 3).T
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b), pa.array(joins == 1)], ["a", "b", "joins"])

    own_band = F.floor(F.log("n_shingles") / F.lit(float(BAND)) + 1e-9).bitwiseAND(0xFF)
    key_band = F.shiftrightunsigned("key", 6).bitwiseAND(0xFF)
    keyed = sets.select("id", own_band.alias("band"), F.explode("keys").alias("key"))
    keyed = keyed if keys is None else keyed.join(keys, "key", "left_semi")
    # Sets that only meet in the band above their own also meet in their own.
    shared = keyed.groupBy("key").agg(F.count("*").alias("n"), F.bool_or(F.col("band") == key_band).alias("at_home")
                                      ).where("n > 1 AND at_home").drop("at_home")
    blocks = F.ceil(F.col("n") / block_rows).cast("int")
    members = keyed.join(shared, "key").select("id", "key", blocks.alias("blocks"),
                                              F.pmod(F.xxhash64("id"), blocks).cast("int").alias("slot"))
    members = members.select("id", "key", "slot", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
    members = members.join(sets.select("id", "n_shingles", "bits", "own_marks", "next_marks", *known), "id").select(
        "key", F.least("slot", "other").alias("i"), F.greatest("slot", "other").alias("j"),
        F.struct("id", "slot", "n_shingles", "bits", *known,
                 F.when(own_band == key_band, F.col("own_marks")).otherwise(F.col("next_marks")).alias("marks")).alias("m"))
    groups = members.groupBy("key", "i", "j").agg(F.collect_list("m").alias("m")).where(F.size("m") > 1)
    return groups.select(
        "key", (F.col("i") != F.col("j")).alias("cross"), F.col("m.id").alias("ids"), F.col("m.slot").alias("slots"),
        F.col("m.n_shingles").alias("sizes"), F.col("m.bits").alias("bits"), F.col("m.marks").alias("marks"),
        F.col("m.component" if known else "m.id").alias("labels")
    ).mapInArrow(compare, "a long, b long, joins boolean").distinct()


def judged(pairs: DataFrame, docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """The pairs ``(a, b, joins)`` and whether their whole texts are ``linked``.

    The pairs are written down first, so that where they are few only the texts they need are shuffled.
    """
    pairs = stored(pairs, "candidate-pairs")
    @F.pandas_udf("boolean")
    def compare(a: pd.Series, b: pd.Series) -> pd.Series:
        def check(x: str, y: str) -> bool:
            x, y = shingle_set(x, SHINGLE_WORDS), shingle_set(y, SHINGLE_WORDS)
            both = np.sort(np.concatenate([x, y]))
            return linked(int((both[1:] == both[:-1]).sum()), len(x), len(y))
        return pd.Series([check(x, y) for x, y in zip(a, b, strict=True)], dtype=bool)

    wanted = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    texts = docs.select(F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text")).join(wanted, "id", "left_semi")
    return (pairs.join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b")
            .select("a", "b", "joins", compare("text_a", "text_b").alias("linked")))


def all_links(sets: DataFrame, docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """``(a, b)``: links that connect all sets that links connect.

    Where a pair that was to join others turns out not to be linked, the groups that its members share are compared
    again, now by the components that the links found so far make up.
    """
    first = stored(judged(candidates(sets), docs, doc_id, text), "judged-pairs")
    links = first.where("linked").select("a", "b")
    failed = first.where("joins AND NOT linked").select("a", "b")
    if failed.isEmpty():
        return links
    keys_of = sets.select("id", "keys")
    shared = failed.join(keys_of.toDF("a", "keys_a"), "a").join(keys_of.toDF("b", "keys_b"), "b").select(
        F.explode(F.array_intersect("keys_a", "keys_b")).alias("key")).distinct()
    shared = stored(shared, "shared-keys")
    holders = sets.select("id", F.explode("keys").alias("key")).join(shared, "key", "left_semi").select("id").distinct()
    components = connected_components(links).toDF("id", "found")
    known = sets.join(stored(holders, "key-holders"), "id", "left_semi").join(components, "id", "left").withColumn(
        "component", F.coalesce("found", "id")).drop("found")
    more = judged(candidates(known, shared), docs, doc_id, text).where("linked").select("a", "b")
    return links.union(more)


def near_duplicate_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(doc_id, n_shingles, component_id)`` per row: the smallest id reachable over links, itself included.

    Documents link when the Jaccard similarity of their sets of word shingles is 0.75 or more. Equal sets are one
    node, however many documents share it. Null and empty texts have no shingles and link with nothing. A row with a
    null id takes no part and has a null component; rows that repeat an id share its component.
    """
    sketched = stored(sketches(docs, doc_id, text), "sketches")
    same_set = ["set_id", "n_shingles"]
    full = sketched.where("n_shingles > 0 AND id IS NOT NULL")
    firsts = full.groupBy(same_set).agg(F.min("id").alias("first"))
    sets = stored(full.join(firsts.select(F.col("first").alias("id")), "id", "left_semi").drop("set_id"), "sets")
    components = connected_components(all_links(sets, docs, doc_id, text)).toDF("first", "component")
    labels = firsts.join(components, "first", "left").select(*same_set, F.coalesce("component", "first").alias("component"))
    rows = sketched.select("id", *same_set).join(labels, same_set, "left")
    return rows.select(F.col("id").alias("doc_id"), "n_shingles", F.when(F.col("id").isNotNull(), F.coalesce(
        F.when(F.col("n_shingles") > 0, F.col("component")), F.col("id"))).alias("component_id"))


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document of ``documents``: its number of distinct shingles and its group of near duplicates."""
    return near_duplicate_groups(read_table(spark, tables_dir, "documents"))
