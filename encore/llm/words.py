"""Words and word shingles of UTF-8 text, as 64-bit hashes."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash

_MIX = np.uint64(0x9E3779B97F4A7C15)
_HALF = np.uint64(32)


def utf8(column: pa.Array) -> list[bytes]:
    """The UTF-8 bytes of each text of a string column; a null counts as empty text."""
    return [text or b"" for text in column.cast(pa.binary()).to_pylist()]


def split_words(text: bytes) -> list[bytes]:
    """Words between ASCII white space, with A-Z in lower case."""
    return text.lower().split()


class WordHashes(dict):
    """Hash of each word, remembered for the next time it occurs.

    The memory is emptied when it holds ``limit`` words, so a task that meets
    endless new words keeps a bounded size.
    """

    def __init__(self, limit: int = 500_000):
        super().__init__()
        self.limit = limit

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.limit:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def distinct(values: np.ndarray) -> np.ndarray:
    """Sorted distinct values; sorting beats the hash table of ``np.unique`` on long arrays."""
    values = np.sort(values)
    return values[np.append(True, values[1:] != values[:-1])] if len(values) else values


def shingle_set(hashes: np.ndarray, width: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``width`` words.

    A text of fewer words has one shingle, its whole sequence; a text without
    words has none.
    """
    if not len(hashes):
        return hashes
    count = max(len(hashes) - width + 1, 1)
    mixed = np.zeros(count, np.uint64)
    for offset in range(min(width, len(hashes))):
        mixed = (mixed ^ hashes[offset : offset + count]) * _MIX
        mixed ^= mixed >> _HALF
    return distinct(mixed)
