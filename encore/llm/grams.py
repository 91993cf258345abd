"""Byte n-grams of texts, and their values from a table of any size.

A language model over n-grams can outgrow a broadcast, and a row for each
n-gram of each document would outgrow the shuffle. So documents are grouped
into blocks of bounded size, each block names its distinct keys once, a join
fetches their values, and the block is scored with just those.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.llm.words import distinct, utf8
from encore.session import new_run_dir

_BLOCK = 32 << 20  # mean bytes of text in a block
_PART = 2 << 20  # bytes of text turned into n-grams at once
_END = b"\xff"  # never part of UTF-8


def written(df: DataFrame) -> DataFrame:
    """``df`` as a compressed table in the shared folder, which cuts its lineage."""
    path = new_run_dir(df.sparkSession, "step")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def parts(column: pa.Array) -> Iterator[tuple[int, list[bytes]]]:
    """Consecutive texts of about ``_PART`` bytes, each with the row of the first."""
    texts = utf8(column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column)
    start, size = 0, 0
    for at, text in enumerate(texts):
        size += len(text)
        if size >= _PART or at == len(texts) - 1:
            yield start, texts[start : at + 1]
            start, size = at + 1, 0


def grams(texts: list[bytes], size: int) -> tuple[np.ndarray, np.ndarray]:
    """Codes of the ``size``-grams that end at each byte and at the end of each text.

    Zero bytes stand before a text. The second array has the place of each
    text's first code, for ``np.add.reduceat``.
    """
    padding = b"\0" * (size - 1)
    letters = b"".join([*(padding + text + _END for text in texts), b"\0" * 8])
    # The eight bytes from each place on, as one number; the n-gram is its upper part.
    eights = np.ndarray(len(letters) - 8, ">u8", letters, strides=(1,))
    codes = (eights >> np.uint64(64 - 8 * size)).view(np.int64)
    lengths = np.array([len(text) + 1 for text in texts])
    firsts = np.cumsum(lengths) - lengths
    # Codes that end inside the padding of the next text are left out.
    starts = firsts + np.arange(len(texts)) * (size - 1)
    return np.concatenate([codes[start : start + length] for start, length in zip(starts, lengths)]), firsts


class Tally:
    """Distinct keys and their summed counts, in bounded memory."""

    def __init__(self, limit: int = 2_000_000):
        self.limit, self.pending, self.waiting = limit, [], 0

    def add(self, keys: np.ndarray, weight: int = 1) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Count ``keys``; yields what has to leave because it is too much to hold."""
        keys, counts = np.unique(keys, return_counts=True)
        self.pending.append((keys, counts * weight))
        self.waiting += len(keys)
        if self.waiting > self.limit:
            merged = self.merged()
            if len(merged[0]) > self.limit // 2:
                yield merged
                self.pending, self.waiting = [], 0
            else:
                self.pending, self.waiting = [merged], len(merged[0])

    def merged(self) -> tuple[np.ndarray, np.ndarray]:
        if not self.pending:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        keys = np.concatenate([keys for keys, _ in self.pending])
        counts = np.concatenate([counts for _, counts in self.pending])
        order = np.argsort(keys)
        keys, counts = keys[order], counts[order]
        first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
        return keys[first], np.add.reduceat(counts, first)


def count_keys(docs: DataFrame, keys: Callable[[list[bytes]], np.ndarray]) -> DataFrame:
    """Sum over all texts how often ``keys`` gives each key (``key``, ``n``).

    Rows whose column ``learn`` is false give their keys with a count of 0.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tally = Tally()
        for batch in batches:
            for learn in (True, False):
                chosen = batch.filter(batch.column("learn") if learn else pc.invert(batch.column("learn")))
                for _, texts in parts(chosen.column("text")):
                    for full in tally.add(keys(texts), int(learn)):
                        yield pa.RecordBatch.from_arrays(list(map(pa.array, full)), ["key", "n"])
        yield pa.RecordBatch.from_arrays(list(map(pa.array, tally.merged())), ["key", "n"])

    counted = docs.select("text", "learn").mapInArrow(count, "key long, n long")
    return counted.groupBy("key").agg(F.sum("n").alias("n"))


class Values:
    """Values of distinct keys; a key without one has the default.

    A key is looked up in the slot of its hash. Where another key took the slot,
    it is searched for among all keys.
    """

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        order = np.argsort(keys)
        self.keys, self.values = np.append(keys[order], np.iinfo(np.int64).max), np.append(values[order], 0.0)
        self.shift = np.uint64(62 - len(keys).bit_length())
        self.slots = np.full(1 << (64 - int(self.shift)), len(keys), np.int32)
        self.slots[self._slot(self.keys[:-1])] = np.arange(len(keys))

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return (keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> self.shift

    def of(self, keys: np.ndarray, default: float = 0.0) -> np.ndarray:
        at = self.slots[self._slot(keys)]
        missed = np.flatnonzero(self.keys[at] != keys)
        # Sorted distinct keys are searched for far faster than each key where it stands.
        known, place = np.unique(keys[missed], return_inverse=True)
        at[missed] = np.searchsorted(self.keys, known)[place]
        return np.where(self.keys[at] == keys, self.values[at], default)


def score_blocks(
    docs: DataFrame,
    values: DataFrame,
    keys: Callable[[list[bytes]], np.ndarray],
    score: Callable[[Values], Callable[[list[bytes]], list[np.ndarray]]],
    columns: dict[str, str],
) -> DataFrame:
    """Score every text with the ``values`` (``key``, ``value``) of the keys it needs.

    ``keys`` lists what a few texts need. ``score`` gets the values of a whole
    block and returns the function that scores texts, one array for each of
    ``columns``. Returns ``doc_id`` and these columns, one row per input row.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    block = F.pmod(F.xxhash64("doc_id", "text"), F.lit(size // _BLOCK + 1)).alias("block")
    placed = docs.select(F.col("doc_id").cast("long"), "text", block).repartition("block")

    def needed(table: pa.Table) -> pa.Table:
        found = distinct(np.concatenate([distinct(keys(texts)) for _, texts in parts(table.column("text"))]))
        return pa.table({"block": np.full(len(found), table.column("block")[0].as_py()), "key": found})

    def scored(table: pa.Table, fetched: pa.Table) -> pa.Table:
        apply = score(Values(fetched.column("key").to_numpy(), fetched.column("value").to_numpy()))
        results = [apply(texts) for _, texts in parts(table.column("text"))]
        found = [np.concatenate(column) for column in zip(*results)] if results else [np.zeros(0)] * len(columns)
        return pa.table({"doc_id": table.column("doc_id")} | dict(zip(columns, found)))

    fetched = placed.groupBy("block").applyInArrow(needed, "block long, key long").join(values, "key")
    schema = ", ".join(["doc_id long", *(f"{name} {kind}" for name, kind in columns.items())])
    return placed.groupBy("block").cogroup(fetched.select("block", "key", "value").groupBy("block")).applyInArrow(scored, schema)
