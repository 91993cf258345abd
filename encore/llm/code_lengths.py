"""Log probability of texts by context-tree weighting.

Every byte is eight binary decisions. Each decision has a tree of contexts, the
last 0 to 5 bytes, and each context a Krichevsky-Trofimov estimate from the
training texts. From the deepest contexts up, a node weighs its own estimate
against those of its children by how well either codes the training texts; the
probability of a decision mixes the estimates of all depths by these weights.

Spark counts the n-grams of the whole corpus and builds the tree below every
pair of bytes apart, then its two shortest depths, which gives each n-gram its
probability. N-grams that occur only in other texts take part with a count of
zero, so every text can be scored from the same table.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.llm.grams import Values, count_keys, grams, score_blocks, written

_DEPTH = 5
_END = b" \xff "  # the end of a text, as a token that no word of UTF-8 equals
_WHITE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
_LETTERS = np.array([xxhash.xxh3_64_intdigest(bytes([letter])) for letter in range(256)], np.uint64)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))

_HALVES = np.array([0.0, *(math.lgamma(twice / 2) for twice in range(1, 64))])


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Log of the gamma function at positive multiples of one half; Stirling's series from 32 on."""
    series = (x - 0.5) * np.log(x) - x + math.log(2 * math.pi) / 2 + 1 / (12 * x) - 1 / (360 * x**3)
    return np.where(x < 32, _HALVES[np.minimum(2 * x, 63).astype(np.int64)], series)


def _estimate(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log probability that the Krichevsky-Trofimov estimator gives a sequence with these counts."""
    return _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5) - _log_gamma(zeros + ones + 1.0) - math.log(math.pi)


class _Level:
    """The nodes of one depth among the decisions of some n-grams."""

    def __init__(self, decisions: np.ndarray, bits: np.ndarray, counts: np.ndarray, size: int, deeper: _Level | None):
        # A decision is the context above the eight bits that name the node in its byte.
        self.nodes, self.first, self.place = np.unique(
            decisions & ((1 << 8 * (size + 1)) - 1), return_index=True, return_inverse=True
        )
        self.zeros = np.bincount(self.place, counts * (1 - bits), len(self.nodes))
        self.ones = np.bincount(self.place, counts * bits, len(self.nodes))
        self.coded, self.own = _estimate(self.zeros, self.ones), np.ones(len(self.nodes))
        if deeper is not None:
            below = np.bincount(self.place[deeper.first], deeper.coded, len(self.nodes))
            both = np.logaddexp(self.coded, below)
            self.coded, self.own = both - math.log(2), np.exp(self.coded - both)

    def mix(self, deeper: np.ndarray | float) -> np.ndarray:
        """Probability of a one for each decision, given that of the deeper contexts."""
        one, own = ((self.ones + 0.5) / (self.zeros + self.ones + 1))[self.place], self.own[self.place]
        return own * one + (1 - own) * deeper


def _subtree(table: pa.Table, depth: int) -> tuple[_Level, np.ndarray, np.ndarray]:
    """Depth 2 of the tree below one pair of bytes, and each decision's bit and probability there."""
    keys, counts = table.column("key").to_numpy(), table.column("n").to_numpy()
    at = np.arange(8)
    node = (1 << at) | (keys[:, None] & 255) >> (8 - at)
    bits = ((keys[:, None] >> (7 - at)) & 1).ravel()
    decisions = ((keys[:, None] >> 8 << 8) | node).ravel()
    levels = [None]
    for size in range(depth, 1, -1):
        levels.append(_Level(decisions, bits, np.repeat(counts, 8), size, levels[-1]))
    chance = 0.0
    for level in levels[1:]:
        chance = level.mix(chance)
    return levels[-1], bits, chance


def context_tree(counts: DataFrame, depth: int = _DEPTH) -> DataFrame:
    """Log10 probability (``value``) of the last byte of each n-gram (``key``) after the others.

    ``counts`` has the ``depth + 1``-grams as ``key`` and their count ``n``, which
    may be 0. N-grams that share the last two bytes of their context are worked
    on together: such a group holds distinct n-grams only, so no frequent
    text makes it large. Depths 0 and 1 have at most 65,536 nodes in all.
    """
    counts = counts.withColumn("pair", F.shiftright("key", 8).bitwiseAND(0xFFFF))

    def summed(table: pa.Table) -> pa.Table:
        top, _, _ = _subtree(table, depth)
        return pa.table({"node": top.nodes, "zeros": top.zeros, "ones": top.ones, "coded": top.coded})

    tops = written(counts.groupBy("pair").applyInArrow(summed, "node long, zeros double, ones double, coded double"))

    def mixed(table: pa.Table) -> pa.Table:
        # One node of the byte after every pair of bytes: 65,536 rows at most.
        node, zeros, ones, coded = (table.column(name).to_numpy() for name in ("node", "zeros", "ones", "coded"))
        _, place = np.unique(node >> 8 & 255, return_inverse=True)
        own, one = [], []
        for place in (place, np.zeros(place.max() + 1, np.int64)):
            zeros, ones, below = (np.bincount(place, values) for values in (zeros, ones, coded))
            here = _estimate(zeros, ones)
            both = np.logaddexp(here, below)
            coded = both - math.log(2)
            own.append(np.exp(here - both))
            one.append((ones + 0.5) / (zeros + ones + 1))
        _, place = np.unique(node >> 8 & 255, return_inverse=True)
        known = own[1] * one[1] + (1 - own[1]) * own[0] * one[0]
        rest = (1 - own[1]) * (1 - own[0])
        return pa.table({"pair": node >> 8, "node": node, "known": known[place], "rest": rest[place]})

    def valued(table: pa.Table, shorter: pa.Table) -> pa.Table:
        top, bits, chance = _subtree(table, depth)
        order = np.argsort(shorter.column("node").to_numpy())  # the same nodes as in top
        known, rest = (shorter.column(name).to_numpy()[order][top.place] for name in ("known", "rest"))
        one = known + rest * chance
        value = np.log10(np.where(bits == 1, one, 1 - one)).reshape(-1, 8).sum(axis=1)
        return pa.table({"key": table.column("key"), "value": value})

    shorter = tops.groupBy(F.col("node").bitwiseAND(255)).applyInArrow(mixed, "pair long, node long, known double, rest double")
    return counts.groupBy("pair").cogroup(shorter.groupBy("pair")).applyInArrow(valued, "key long, value double")


def _tokens(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Negative keys of all tokens of the texts, and the place of each text's first.

    A word's key is its polynomial hash: a difference of running sums over the
    letters, moved to the word's start.
    """
    letters = np.frombuffer(b"".join([b" ", *(text.lower() + _END for text in texts)]), np.uint8)
    edges = np.flatnonzero(np.diff(_WHITE[letters]))  # the places before each word and at its last letter
    before, last = edges[::2], edges[1::2]
    sums = np.full(len(letters), _BASE)
    np.cumprod(sums, out=sums)
    sums *= _LETTERS[letters]
    np.cumsum(sums, out=sums)
    hashes = (sums[last] - sums[before]) * _INVERSE ** before.astype(np.uint64)
    lengths = np.array([len(text) + len(_END) for text in texts])
    return (hashes | np.uint64(1 << 63)).view(np.int64), np.searchsorted(before, np.cumsum(lengths) - lengths)


def score_texts(docs: DataFrame, learn: Column) -> DataFrame:
    """Log10 probabilities of every whole text, learned from the rows where ``learn`` is true.

    Returns per input row ``doc_id``, ``n_tokens`` (words and one end),
    ``n_known`` (tokens that occur in training), ``train_tokens``,
    ``base_score`` (single tokens with add-one smoothing), ``score`` (the context
    tree's, for all bytes and the end) and ``bits_per_byte``.

    Null texts count as empty: one end token. Without any text to learn from,
    every decision has probability one half. An empty table gives no row.
    """

    def keys(texts: list[bytes]) -> np.ndarray:
        return np.concatenate([_tokens(texts)[0], grams(texts, _DEPTH + 1)[0]])

    docs = docs.withColumn("learn", F.coalesce(learn, F.lit(False))).select("doc_id", F.coalesce("text", F.lit("")).alias("text"), "learn")
    counts = written(count_keys(docs, keys).filter("key >= 0 OR n > 0"))
    tokens = counts.filter("key < 0")
    total, kinds = tokens.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    values = tokens.select("key", F.col("n").cast("double").alias("value")).unionByName(context_tree(counts.filter("key >= 0")))

    def score(values: Values):
        def apply(texts: list[bytes]) -> list[np.ndarray]:
            tokens, first = _tokens(texts)
            seen = values.of(tokens)
            lengths = np.diff(np.append(first, len(tokens)))
            codes, start = grams(texts, _DEPTH + 1)
            base = np.add.reduceat(np.log10(seen + 1), first) - lengths * math.log10(total + kinds + 1)
            found = np.add.reduceat(values.of(codes), start)
            size = np.diff(np.append(start, len(codes)))
            return [lengths, np.add.reduceat((seen > 0).astype(np.int64), first), base, found, -found / math.log10(2) / size]

        return apply

    columns = {"n_tokens": "long", "n_known": "long", "base_score": "double", "score": "double", "bits_per_byte": "double"}
    return score_blocks(docs, values, keys, score, columns).select(
        "doc_id", "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"), "base_score", "score", "bits_per_byte"
    )
