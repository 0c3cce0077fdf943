"""Words of a text: maximal runs of characters that are not ASCII white space.

``word_array`` is the native form; ``lower_words`` is the same rule for code that already
runs in a Python worker, with A-Z lower-cased.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_BREAK = r"[\x20\x09-\x0D]+"


def word_array(text: Column) -> Column:
    """The words of a text in order; none for null."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), WORD_BREAK), "")


def lower_words(text: str | None) -> list[bytes]:
    """The words as UTF-8, A-Z lower-cased; other letters stay as they are."""
    return text.encode().lower().split() if text else []


class WordHashes(dict):
    """64-bit hash of each word, kept while a worker meets the word again.

    ``limit`` bounds the memory; past it the words are simply hashed anew.
    """

    limit = 1_000_000

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.limit:
            self.clear()
        h = self[word] = xxhash.xxh3_64_intdigest(word)
        return h

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection, so it never merges two of them)."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """One hash for each run of ``size`` consecutive words."""
    n = len(hashes) - size + 1
    if n <= 0:
        return hashes[:0]
    h = hashes[:n]
    for j in range(1, size):
        h = mix(h) + hashes[j : n + j]
    return mix(h)


def in_chunks(texts: list, most: int = 2_000_000) -> Iterator[tuple[int, int]]:
    """Split a batch into runs of texts of about ``most`` characters, to bound memory."""
    start = total = 0
    for i, text in enumerate(texts):
        total += len(text) if text else 0
        if total >= most:
            yield start, i + 1
            start, total = i + 1, 0
    if start < len(texts):
        yield start, len(texts)
