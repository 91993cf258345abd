"""Benchmark passages inside documents, found by q-gram counts and banded alignment.

A text that differs from a benchmark item by at most ``k`` edits still shares
``length + 1 - q - k * q`` of the item's q-grams with it, and their positions
differ by nearly the same amount: they lie in one diagonal band. So the q-grams
that documents share with the benchmark are counted in overlapping bands, and
only regions that reach the bound are aligned.

The benchmark is read in blocks of bounded size; every document is held
against each block where it is, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.llm.words import utf8

_Q = 12
_LEAST = 12  # bytes of the shortest item that names a passage
_HITS = 1 << 20  # shared q-grams counted at once
_BLOCK = 4 << 20  # bytes of benchmark text held against the documents at once
_BUFFER = 1 << 20  # bytes of documents searched at once
_SPACES = bytes.maketrans(b"\t\n\x0b\x0c\r" + bytes(range(65, 91)), b" " * 5 + bytes(range(97, 123)))


def _plain(text: bytes) -> bytes:
    """A-Z in lower case and every white space as a blank; positions stay."""
    return text.translate(_SPACES)


def _grams(text: np.ndarray, q: int) -> np.ndarray:
    """A 64-bit code of the ``q`` bytes from each position on."""
    if len(text) < q:
        return np.zeros(0, np.uint64)
    count, codes, done = len(text) + 1 - q, np.zeros(len(text) + 1 - q, np.uint64), 0
    whole, width = text.astype(np.uint64), 1  # the codes of ``width`` bytes, which doubles
    while done < q:
        if q & width:
            codes = (codes ^ whole[done : done + count]) * np.uint64(0x9E3779B97F4A7C15)
            codes ^= codes >> np.uint64(29)
            done += width
        if done < q:
            whole = whole[:-width] * np.uint64(0xC2B2AE3D27D4EB4F) + whole[width:]
            width *= 2
    return codes


def gram_length(rate: float) -> int:
    """The longest q-gram that any text with the allowed edits still shares with its item, 12 at most.

    Edits in ``rate`` of the length leave a whole stretch of more than half of 1 / rate bytes.
    """
    return _Q if rate <= 0 else max(1, min(_Q, int(1 / (2 * rate))))


def aligned_edits(item: np.ndarray, text: np.ndarray, low: int, high: int, most: int) -> int:
    """Fewest edits that turn ``item`` into a part of ``text``, or ``most + 1``.

    Only alignments whose diagonals (text position less item position) stay
    from ``low`` to ``high`` count.
    """
    diagonals = np.arange(low, high + 1)
    ramp = np.arange(len(diagonals))
    padded = np.concatenate([text, np.zeros(1, np.uint8)])
    inside = (diagonals >= 0) & (diagonals <= len(text))
    costs = np.where(inside, 0, most + 1)
    for at, letter in enumerate(item):
        places = diagonals + at
        reachable = (places >= 0) & (places < len(text))
        replaced = costs + (~reachable | (padded[np.where(reachable, places, -1)] != letter))
        dropped = np.append(costs[1:], most + 1) + 1
        costs = np.minimum(replaced, dropped)
        costs = np.minimum.accumulate(costs - ramp) + ramp
        if costs.min() > most:
            return most + 1
    return int(min(costs.min(), most + 1))


class PassageIndex:
    """Finds the items of one block of the benchmark in texts."""

    def __init__(self, items: list[tuple[int, bytes]], rate: float):
        self.ids = [item_id for item_id, _ in items]
        self.texts = [np.frombuffer(_plain(text), np.uint8) for _, text in items]
        lengths = np.array([len(text) for text in self.texts])
        self.edits = (lengths * rate).astype(np.int64)
        self.q = gram_length(rate)
        self.least = lengths + 1 - self.q - self.edits * self.q  # 1 or more, by the choice of q
        codes = [_grams(text, self.q) for text in self.texts]
        codes, owners, places = (
            np.concatenate(codes), np.repeat(np.arange(len(codes)), [len(c) for c in codes]),
            np.concatenate([np.arange(len(c)) for c in codes]),
        )
        order = np.argsort(codes, kind="stable")
        self.owners, self.places = owners[order], places[order]
        self.codes, self.first, self.count = np.unique(codes[order], return_index=True, return_counts=True)
        self.maybe = np.zeros(1 << 22, bool)
        self.maybe[self.codes >> np.uint64(42)] = True

    def _hits(self, text: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Item and diagonal of every q-gram that the text shares with an item, in parts of bounded size.

        A q-gram such as a run of blanks may stand at many places of both.
        """
        codes = _grams(text, self.q)
        at = np.flatnonzero(self.maybe[codes >> np.uint64(42)])
        found = np.minimum(np.searchsorted(self.codes, codes[at]), len(self.codes) - 1)
        same = self.codes[found] == codes[at]
        at, found = at[same], found[same]
        total = np.cumsum(self.count[found])
        parts = np.searchsorted(total, np.arange(_HITS, total[-1], _HITS)) if len(total) else []
        for places, grams in zip(np.split(at, parts), np.split(found, parts)):
            times = self.count[grams]
            step = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
            postings = np.repeat(self.first[grams], times) + step
            yield self.owners[postings], np.repeat(places, times) - self.places[postings]

    def search(self, texts: list[bytes]) -> Iterator[tuple[int, int, int, int]]:
        """Number of the text, item id, first byte and edits of each passage found."""
        starts = np.cumsum([0] + [len(text) + 1 for text in texts])
        whole = np.frombuffer(_plain(b"\0".join(texts)), np.uint8)
        # Bands are numbered from the first one that an item can reach.
        shift = -max(map(len, self.texts), default=0) - 2
        span = len(whole) - shift + 2
        parts = []
        for owners, diagonals in self._hits(whole):
            keys = owners * span + diagonals // (self.edits[owners] + 1) - shift
            parts.append(np.unique(np.concatenate([keys, keys - 1]), return_counts=True))
        if not parts:
            return
        keys, owners = np.unique(np.concatenate([found for found, _ in parts]), return_inverse=True)
        counts = np.bincount(owners, np.concatenate([times for _, times in parts]), len(keys))
        best: dict[tuple[int, int], tuple[int, int]] = {}
        # Neighbouring bands that reach the bound are aligned together.
        keys = keys[counts >= self.least[keys // span]]
        for run in np.split(keys, np.flatnonzero(np.diff(keys) != 1) + 1) if len(keys) else []:
            item, band = int(run[0] // span), int(run[0] % span + shift)
            text, most = self.texts[item], int(self.edits[item])
            low = band * (most + 1)
            high = low + (len(run) + 1) * (most + 1) - 1
            # The region may touch two texts; each is searched by itself.
            first = max(int(np.searchsorted(starts, low, "right")) - 1, 0)
            last = int(np.searchsorted(starts, high + len(text), "right")) - 1
            for number in range(first, min(last, len(texts) - 1) + 1):
                begin = max(low - most, starts[number])
                region = whole[begin : min(high + len(text) + most, starts[number + 1] - 1)]
                if len(region) < len(text) - most:
                    continue
                place = region.tobytes().find(text.tobytes())
                edits = 0 if place >= 0 else aligned_edits(text, region, low - begin, high - begin, most)
                if edits <= most:
                    found = (edits, int(begin - starts[number]) + max(place, 0))
                    best[number, item] = min(found, best.get((number, item), found))
        for (number, item), (edits, position) in best.items():
            yield number, self.ids[item], position, edits


def _blocks(benchmark: DataFrame) -> Iterator[list[tuple[int, bytes]]]:
    block, size = [], 0
    for row in benchmark.select(F.col("item_id").cast("long"), "text").toLocalIterator():
        text = (row.text or "").encode()
        if len(text) >= _LEAST:
            block.append((row.item_id, text))
            size += len(text)
        if size >= _BLOCK:
            yield block
            block, size = [], 0
    if block:
        yield block


def _buffers(texts: list[bytes]) -> Iterable[tuple[int, list[bytes]]]:
    start, size = 0, 0
    for at, text in enumerate(texts):
        size += len(text)
        if size >= _BUFFER or at == len(texts) - 1:
            yield start, texts[start : at + 1]
            start, size = at + 1, 0


def find_passages(docs: DataFrame, benchmark: DataFrame, rate: float = 0.05) -> DataFrame:
    """Documents that hold a benchmark item with edits in at most ``rate`` of its length.

    Case of A-Z and the kind of white space do not matter; lengths and edits
    count UTF-8 bytes. Returns one row per document and item found: ``doc_id``,
    ``item_id``, ``position`` (byte from which the passage begins, or the region
    aligned with it) and ``edits``.

    Null and empty texts hold nothing. Items under 12 bytes are too short to
    name a passage and are ignored. Repeated rows of either table give repeated
    results. An empty benchmark or table of documents gives no row.
    """
    return _found(docs.select(F.col("doc_id").cast("long"), "text", F.lit(None).cast("string").alias("digest")), benchmark, rate).drop("digest")


def _found(docs: DataFrame, benchmark: DataFrame, rate: float) -> DataFrame:
    """The passages in ``docs``, which has ``doc_id``, ``text`` and a ``digest`` that is handed on."""
    schema = "doc_id long, digest string, item_id long, position long, edits int"

    def finder(items: list[tuple[int, bytes]]):
        def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            index = PassageIndex(items, rate)
            for batch in batches:
                names, rows = list(zip(batch.column("doc_id").to_pylist(), batch.column("digest").to_pylist())), []
                for start, texts in _buffers(utf8(batch.column("text"))):
                    rows += [(*names[start + number], *found) for number, *found in index.search(texts)]
                if rows:
                    columns = list(zip(*rows))
                    types = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.int32()]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(column, kind) for column, kind in zip(columns, types)],
                        ["doc_id", "digest", "item_id", "position", "edits"],
                    )

        return find

    found = [docs.mapInArrow(finder(items), schema) for items in _blocks(benchmark)]
    return reduce(DataFrame.unionByName, found) if found else docs.sparkSession.createDataFrame([], schema)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, rate: float = 0.05) -> DataFrame:
    """``docs`` without the documents that hold a benchmark passage, all columns kept.

    Documents without ``doc_id`` are told apart by their text.
    """
    digest = F.when(docs["doc_id"].isNull(), F.sha2(docs["text"], 256))
    found = _found(docs.select(F.col("doc_id").cast("long"), "text", digest.alias("digest")), benchmark, rate)
    found = found.select("doc_id", "digest").distinct().toDF("_id", "_digest")
    same = docs["doc_id"].eqNullSafe(found["_id"]) & digest.eqNullSafe(found["_digest"])
    return docs.join(found, same, "left_anti")
