"""Token counts by greedy word pieces, from an automaton that never builds the pieces.

The vocabulary's trie gets failure links, each with the number of pieces that following it completes, as computed
once per vocabulary. A word is then one pass over its bytes: follow edges, and where there is none, add the link's
count and go on from its target. The result is the number of pieces that repeated longest match would cut.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changefeed.session import ship_package
from changefeed.sources.tables import read_table

VOCABULARY_FILE = "byte_bpe_50k.json"
WORD_START = "Ġ"
MAX_CACHED_WORDS = 200_000


def byte_letters() -> dict[str, int]:
    """The letters that byte-level vocabularies write for the 256 bytes: printable Latin-1 as itself, the rest from U+0100."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(rest)}


def read_vocabulary(path: str) -> tuple[list[bytes], list[bytes]]:
    """Pieces that start a word (their leading mark removed) and pieces that continue one, from a tokenizer file.

    The mark alone is an empty piece that starts a word.
    """
    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    special = {t["content"] for t in spec.get("added_tokens", [])}
    letters = byte_letters()
    first, rest = [], []
    for piece in spec["model"]["vocab"]:
        if piece not in special:
            starts = piece.startswith(WORD_START)
            (first if starts else rest).append(bytes(letters[c] for c in piece[starts:]))
    return first, rest


class PieceCounter(dict):
    """Counts the word pieces of a word: ``counter[word]``, -1 for a word that the vocabulary cannot spell.

    A node is a dict of edges by byte. ``links[node]`` holds (pieces completed, next node) for leaving the node
    where it has no fitting edge; next is None where no piece ends. An empty first piece is cut where no longer one
    fits, and continuing pieces follow it. Words looked up before are remembered, up to ``MAX_CACHED_WORDS``; then the
    memory starts anew.
    """

    def __init__(self, first: list[bytes], rest: list[bytes]):
        super().__init__()
        self.edges: list[dict[int, int]] = [{}, {}]
        ends = {self._add(root, piece) for root, pieces in ((0, first), (1, rest)) for piece in pieces if piece}
        self.links: list[tuple[int, int | None]] = [(0, None)] * len(self.edges)
        if b"" in first:
            self.links[0] = (1, 1)
        layer = [0, 1]
        while layer:
            following = []
            for parent in layer:
                for byte, node in self.edges[parent].items():
                    following.append(node)
                    self.links[node] = (1, 1) if node in ends else self._popped(parent, byte)
            layer = following

    def _add(self, node: int, piece: bytes) -> int:
        for byte in piece:
            if byte not in self.edges[node]:
                self.edges[node][byte] = len(self.edges)
                self.edges.append({})
            node = self.edges[node][byte]
        return node

    def _popped(self, parent: int, byte: int) -> tuple[int, int | None]:
        count, node = self.links[parent]
        while node is not None and byte not in self.edges[node]:
            more, node = self.links[node]
            count += more
        return (0, None) if node is None else (count, self.edges[node][byte])

    def count(self, word: bytes) -> int:
        node, pieces = 0, 0
        for byte in word:
            while byte not in self.edges[node]:
                more, node = self.links[node]
                if node is None:
                    return -1
                pieces += more
            node = self.edges[node][byte]
        while node > 1:
            more, node = self.links[node]
            if node is None:
                return -1
            pieces += more
        return pieces

    def __missing__(self, word: bytes) -> int:
        if len(self) >= MAX_CACHED_WORDS:
            self.clear()
        self[word] = n = self.count(word)
        return n


def token_count(text: Column, spark: SparkSession, vocabulary_path: str | None = None) -> Column:
    """Number of greedy word pieces in a text; words are separated by ASCII white space.

    Null and empty texts have 0. A word the vocabulary cannot spell counts as one token; byte-level vocabularies
    spell every word. ``vocabulary_path`` is a byte-level tokenizer file, by default one in ``TOKENIZER_DIR``.
    """
    ship_package(spark)
    path = vocabulary_path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    vocabulary = spark.sparkContext.broadcast(read_vocabulary(path))

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = PieceCounter(*vocabulary.value)
        of = lambda text: sum(abs(counter[w]) for w in text.encode().split()) if text else 0
        for batch in batches:
            yield pd.Series([of(text) for text in batch], dtype="int64")

    return count(text)


def document_token_counts(spark: SparkSession, tables_dir: str, vocabulary_path: str | None = None) -> DataFrame:
    """Per document of ``documents``: ``n_tokens`` of its whole text."""
    docs = read_table(spark, tables_dir, "documents")
    return docs.select("doc_id", token_count(F.col("text"), spark, vocabulary_path).alias("n_tokens"))
