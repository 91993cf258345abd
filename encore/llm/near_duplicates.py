"""Near-duplicate documents by circulant MinHash.

A document is the set of its distinct word shingles. Two random permutations
make its whole signature: the first scatters the shingles over a fixed
universe, the second, shifted by one place for each coordinate, ranks them.
Shifting means that the values of one shingle for all coordinates lie side by
side in memory, so a signature is a row-wise minimum over slices.

Documents with equal sets form one class, so thousands of copies cost one row.
Classes that agree on any band of coordinates are candidates, and a link
counts only after the exact Jaccard similarity of the full sets. First each
class is compared with one hub of its buckets, which joins a group of near
copies in a linear number of comparisons. Then all classes that still share a
bucket across different groups are compared, in blocks where a bucket is
large, so that no candidate is left out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.llm.words import WordHashes, shingle_set, split_words, utf8
from encore.operators.graph import connected_components
from encore.session import ensure_checkpoint_dir

_UNIVERSE = 1 << 20
_CROWD = 25  # buckets of more classes are compared in blocks, smaller ones in pairs
_BLOCK = 1000
_COLUMNS = 8192  # shingles in one matrix product, which bounds its memory
_SLICE = 4096  # shingles ranked at once, which bounds the memory of a very long document


class CirculantMinHash:
    """Signatures of sets of 64-bit hashes from two permutations."""

    def __init__(self, size: int, seed: int = 7):
        random = np.random.default_rng(seed)
        self.scatter = random.permutation(_UNIVERSE).astype(np.uint32)
        ranks = random.permutation(_UNIVERSE).astype(np.uint32)
        circle = np.concatenate([ranks, ranks[: size - 1]])
        self.shifted = np.lib.stride_tricks.sliding_window_view(circle, size)
        self.size = size

    def signature(self, hashes: np.ndarray) -> np.ndarray:
        places = self.scatter[(hashes & np.uint64(_UNIVERSE - 1)).astype(np.int64)]
        lowest = np.full(self.size, np.iinfo(np.uint32).max, np.uint32)
        for start in range(0, len(places), _SLICE):
            np.minimum(lowest, self.shifted[places[start : start + _SLICE]].min(axis=0), out=lowest)
        return lowest


def _signed(width: int, bands: int, rows: int):
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, minhash = WordHashes(), CirculantMinHash(bands * rows)
        for batch in batches:
            sizes, classes, keys = [], [], []
            for text in utf8(batch.column("text")):
                shingles = shingle_set(words.of(split_words(text)), width)
                sizes.append(len(shingles))
                classes.append(xxhash.xxh3_128_digest(shingles.tobytes()))
                if len(shingles):
                    signature = minhash.signature(shingles).reshape(bands, rows)
                    keys.append([
                        xxhash.xxh3_64_intdigest(part.tobytes(), seed=band) - (1 << 63)
                        for band, part in enumerate(signature)
                    ])
                else:
                    keys.append([])
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array(sizes, pa.int64()),
                    pa.array(classes, pa.binary()),
                    pa.array(keys, pa.list_(pa.int64())),
                ],
                ["doc_id", "n_shingles", "class", "bands"],
            )

    return sign


def _sets(width: int):
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordHashes()
        for whole in batches:
            for start in range(0, whole.num_rows, 256):
                batch = whole.slice(start, 256)
                sets = [shingle_set(words.of(split_words(text)), width).view(np.int64) for text in utf8(batch.column("text"))]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), pa.array(sets, pa.list_(pa.int64()))], ["node", "shingles"]
                )

    return build


def _similar(docs: DataFrame, pairs: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs (``src``, ``dst``) whose full shingle sets reach the similarity."""
    pairs = pairs.checkpoint()
    named = pairs.select(F.explode(F.array("src", "dst")).alias("doc_id")).distinct()
    texts = docs.join(named, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    sets = texts.mapInArrow(_sets(width), "node long, shingles array<long>")
    both = (
        pairs.join(sets.toDF("src", "_a"), "src")
        .join(sets.toDF("dst", "_b"), "dst")
        .select("src", "dst", F.size("_a").alias("_na"), F.size("_b").alias("_nb"), F.size(F.array_intersect("_a", "_b")).alias("_both"))
    )
    return both.filter(100 * F.col("_both") >= percent * (F.col("_na") + F.col("_nb") - F.col("_both"))).select("src", "dst")


def _block_links(percent: int):
    """Links that join the groups of two blocks of rows, found by one matrix product."""

    def link(table: pa.Table) -> pa.Table:
        nodes = table.column("node").to_numpy()
        _, component = np.unique(table.column("component").to_numpy(), return_inverse=True)
        sets = table.column("shingles").combine_chunks()
        sizes = np.diff(sets.offsets.to_numpy())
        owner = np.repeat(np.arange(len(nodes)), sizes)
        _, term, seen = np.unique(sets.flatten().to_numpy(), return_inverse=True, return_counts=True)
        shared = np.cumsum(seen > 1) - 1  # a shingle of one row alone is in no intersection
        owner, term = owner[seen[term] > 1], shared[term[seen[term] > 1]]
        both = np.zeros((len(nodes), len(nodes)), np.float32)
        order = np.argsort(term)
        owner, term = owner[order], term[order]
        for low in range(0, int(shared[-1]) + 1 if len(shared) else 0, _COLUMNS):
            part = slice(*np.searchsorted(term, [low, low + _COLUMNS]))
            present = np.zeros((len(nodes), _COLUMNS), np.float32)
            present[owner[part], term[part] - low] = 1
            both += present @ present.T
        linked = 100 * both >= percent * (sizes[:, None] + sizes[None, :] - both)
        linked |= component[:, None] == component[None, :]
        groups, before = component, None
        while before is None or (groups != before).any():
            before, groups = groups, np.where(linked, groups[None, :], len(nodes)).min(axis=1)
        # One row of each group that was separate is enough to join it to the first row of its new group.
        _, one = np.unique(component, return_index=True)
        _, first, place = np.unique(groups, return_index=True, return_inverse=True)
        one = one[nodes[one] != nodes[first[place[one]]]]
        return pa.table({"src": nodes[one], "dst": nodes[first[place[one]]]})

    return link


def _crowd_links(docs: DataFrame, placed: DataFrame, width: int, percent: int) -> DataFrame:
    """Links across the groups of large buckets, compared block by block.

    A bucket is split into blocks of about ``_BLOCK`` rows and every pair of
    its blocks is one unit of work, so no task holds a whole bucket and no
    pair of documents becomes a row unless it is a link.
    """
    named = placed.select(F.col("node").alias("doc_id")).distinct()
    sets = (
        docs.join(named, "doc_id", "left_semi").dropDuplicates(["doc_id"])
        .mapInArrow(_sets(width), "node long, shingles array<long>")
    )
    blocks = F.ceil(F.col("members") / _BLOCK)
    own = F.pmod(F.xxhash64("node"), blocks)
    return (
        placed.withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
        .select("bucket", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "node", "component")
        .join(sets, "node")
        .groupBy("bucket", "low", "high")
        .applyInArrow(_block_links(percent), "src long, dst long")
        .distinct()
    )


def near_duplicates(
    docs: DataFrame, percent: int = 75, width: int = 5, bands: int = 32, rows: int = 5
) -> DataFrame:
    """Group documents linked by a Jaccard similarity of ``percent`` or more.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns
    one row per input row: ``doc_id``, ``n_shingles`` (size of its set),
    ``component_id`` (smallest ``doc_id`` it is linked with, itself included,
    through any chain of links) and ``kept`` (whether it is that document).

    Null, empty and white-space-only texts have no shingles and are linked
    with nothing. A row without ``doc_id`` is never linked either: its
    ``component_id`` is null and it is kept. Rows that repeat a ``doc_id``
    count as one document. An empty table gives an empty result.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text"))
    signed = docs.mapInArrow(
        _signed(width, bands, rows), "doc_id long, n_shingles long, class binary, bands array<long>"
    ).checkpoint()
    linkable = signed.filter("doc_id IS NOT NULL AND n_shingles > 0")
    classes = linkable.groupBy("class").agg(
        F.min("doc_id").alias("node"), F.any_value("n_shingles").alias("n"), F.any_value("bands").alias("bands")
    )
    entries = classes.select("node", "n", F.explode("bands").alias("bucket"))
    hubs = entries.groupBy("bucket").agg(F.min(F.struct("node", "n")).alias("hub"), F.count(F.lit(1)).alias("members"))
    shared = entries.join(hubs.filter("members > 1"), "bucket").checkpoint()

    def sized(a: str, b: str):
        return 100 * F.least(a, b) >= percent * F.greatest(a, b)

    # Most members of a group of near copies are linked by the smallest hub of their buckets alone.
    first = (
        shared.filter((F.col("node") != F.col("hub.node")) & sized("n", "hub.n"))
        .groupBy(F.col("node").alias("src")).agg(F.min("hub.node").alias("dst"))
    )
    links = _similar(docs, first, width, percent).checkpoint()
    nodes = shared.select("node").distinct()
    groups = connected_components(nodes, links)

    # Buckets that still hold several groups: compare their members across the groups.
    placed = shared.select("bucket", "node", "n", "members").join(groups, "node")
    mixed = placed.groupBy("bucket").agg(F.min("component").alias("_low"), F.max("component").alias("_high"))
    placed = placed.join(mixed.filter("_low < _high").select("bucket"), "bucket").checkpoint()
    few = placed.filter(F.col("members") <= _CROWD)
    rest = (
        few.alias("l").join(few.alias("r"), "bucket")
        .filter((F.col("l.node") < F.col("r.node")) & (F.col("l.component") != F.col("r.component")) & sized("l.n", "r.n"))
        .select(F.col("r.node").alias("src"), F.col("l.node").alias("dst"))
        .distinct()
        .join(first, ["src", "dst"], "left_anti")
    )
    crowds = _crowd_links(docs, placed.filter(F.col("members") > _CROWD), width, percent)
    links = links.unionByName(_similar(docs, rest, width, percent)).unionByName(crowds).checkpoint()
    groups = connected_components(nodes, links)

    members = classes.select("class", "node").join(groups, "node", "left").select(
        F.col("class").alias("_class"), F.coalesce("component", "node").alias("_component")
    )
    component = F.when(F.col("n_shingles") > 0, F.col("_component")).otherwise(F.col("doc_id"))
    return (
        signed.join(members, (signed["class"] == members["_class"]) & F.col("doc_id").isNotNull(), "left")
        .withColumn("component_id", F.when(F.col("doc_id").isNotNull(), component))
        .select("doc_id", "n_shingles", "component_id", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)).alias("kept"))
    )


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """``docs`` with one document of each group of near-duplicates, all columns kept."""
    repeats = near_duplicates(docs, **options).filter("NOT kept").select("doc_id")
    return docs.join(repeats, "doc_id", "left_anti").select(*docs.columns)
