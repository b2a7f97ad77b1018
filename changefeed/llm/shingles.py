"""Hashes of words and of runs of words, computed for a whole text at once.

Each hash is 64 bits. A run's hash comes from prefix sums of the word hashes, so runs of any length cost the same.
Words are separated by ASCII white space.
"""

from __future__ import annotations

import numpy as np

FACTOR = 0x9E3779B97F4A7C15
INVERSE = pow(FACTOR, -1, 1 << 64)
SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
BYTE_VALUES = np.random.default_rng(5).integers(1, 1 << 63, 256, np.uint64)

_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _tables(n: int) -> list[np.ndarray]:
    """Powers of ``FACTOR`` and of its inverse, for ``n`` places at least."""
    if len(_powers[0]) < n:
        size = 1 << n.bit_length()
        for i, base in enumerate((FACTOR, INVERSE)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[i] = np.cumprod(steps)
    return _powers


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit over the whole number."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _sums(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    powers, inverses = _tables(len(values) + 1)
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers[:len(values)], out=total[1:])
    return mixed((total[ends] - total[starts]) * inverses[starts])


def word_spans(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each word in UTF-8 bytes."""
    edge = np.diff(np.concatenate([[True], SPACE[np.frombuffer(data, np.uint8)], [True]]).view(np.int8))
    return np.flatnonzero(edge == -1), np.flatnonzero(edge == 1)


def word_hashes(data: bytes) -> np.ndarray:
    """A hash of each word, in order."""
    return _sums(BYTE_VALUES[np.frombuffer(data, np.uint8)], *word_spans(data))


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """A hash of each run of ``length`` consecutive words, by start; none if there are fewer words."""
    starts = np.arange(max(0, len(words) - length + 1))
    return _sums(words, starts, starts + length)


def distinct(hashes: np.ndarray) -> np.ndarray:
    """The different values, sorted."""
    hashes = np.sort(hashes)
    return hashes[np.concatenate([[True], hashes[1:] != hashes[:-1]])] if len(hashes) else hashes


def shingle_set(text: str | None, length: int) -> np.ndarray:
    """The distinct runs of ``length`` words of a text with A-Z in lower case, as sorted hashes.

    A text of fewer words is one run; one without words has none.
    """
    words = word_hashes((text or "").encode("utf-8", "replace").lower())
    return distinct(run_hashes(words, min(length, len(words)))) if len(words) else words
