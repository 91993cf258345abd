"""Toxicity of texts by a small convolutional network.

Each word is the sum of hashed embeddings of the word and of its beginnings,
so inflected and unseen forms share what was learned. Filters over one, two
and three neighbouring words are max-pooled over the whole text, however long.
The network is trained with numpy on a bounded sample of labelled documents;
a held-back part of the sample gives each language its own threshold.
Scoring needs no shuffle: every task applies the fixed-size network.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.llm.words import utf8

_WIDTHS = (1, 2, 3)
_TAPS = [(width, place) for width in _WIDTHS for place in range(width)]
_PUNCTUATION = bytes.maketrans(
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ!\"#$%&()*+,./:;<=>?@[\\]^_`{|}~", b"abcdefghijklmnopqrstuvwxyz" + b" " * 30
)
_FEATURES = 3
_hash = xxhash.xxh3_64_intdigest
_SLICE = 16_384  # words filtered at once, which bounds the memory of a very long text
_WORDS = 200_000  # words remembered by a task


def _tokens(text: bytes) -> list[bytes]:
    return text.translate(_PUNCTUATION).split()


def _features(word: bytes, buckets: int) -> list[int]:
    """Buckets of the whole word and of its first bytes (bucket 0 is padding)."""
    return [1 + _hash(part) % (buckets - 1) for part in (word, b"^" + word[:4], b"^" + word[:6])]


@dataclass
class ConvNet:
    """Weights of the network; ``taps`` holds one matrix for each place of each filter width."""

    buckets: int = 1 << 15
    size: int = 8
    filters: int = 8
    seed: int = 5
    embedding: np.ndarray = field(init=False)
    taps: np.ndarray = field(init=False)
    shift: np.ndarray = field(init=False)
    output: np.ndarray = field(init=False)
    bias: float = 0.0

    def __post_init__(self):
        random = np.random.default_rng(self.seed)
        self.embedding = random.normal(0, 0.1, (self.buckets, self.size)).astype(np.float32)
        self.embedding[0] = 0
        self.taps = random.normal(0, 0.5, (len(_TAPS), self.size, self.filters)).astype(np.float32)
        self.shift = np.zeros((len(_WIDTHS), self.filters), np.float32)
        self.output = random.normal(0, 0.5, (len(_WIDTHS), self.filters)).astype(np.float32)

    def project(self, words: np.ndarray) -> np.ndarray:
        """What each word (a row) adds to every filter, at each place of the filter."""
        return words @ self.taps.transpose(1, 0, 2).reshape(self.size, -1)

    def windows(self, projected: np.ndarray) -> Iterator[np.ndarray]:
        """Filter values of all windows (rows), for each width; needs three words or more."""
        tap = 0
        for width in _WIDTHS:
            count = len(projected) - width + 1
            places = [projected[at : at + count, (tap + at) * self.filters : (tap + at + 1) * self.filters] for at in range(width)]
            yield sum(places[1:], places[0])
            tap += width

    def logit(self, pooled: np.ndarray) -> float:
        return float((np.maximum(pooled + self.shift, 0) * self.output).sum() + self.bias)


def _probability(logit):
    return 1 / (1 + np.exp(-np.clip(logit, -30, 30)))


def train(texts: list[bytes], labels: list[int], steps: int = 15_000, rate: float = 0.05, **shape) -> ConvNet:
    """Fit the network with Adagrad, one text at a time; both labels weigh the same in total."""
    net = ConvNet(**shape)
    known: dict[bytes, list[int]] = {}
    rows = []
    for text in texts:
        words = _tokens(text)
        for word in words:
            if word not in known:
                known[word] = _features(word, net.buckets)
        features = [known[word] for word in words] + [[0] * _FEATURES] * max(0, 3 - len(words))
        rows.append(np.array(features, np.int32))
    labels = np.array(labels)
    positive = labels.mean() if len(labels) else 0.5
    weight = np.where(labels == 1, 0.5 / max(positive, 1e-6), 0.5 / max(1 - positive, 1e-6))
    seen = {name: np.full_like(getattr(net, name), 1e-3) for name in ("embedding", "taps", "shift", "output")}
    seen_bias = 1e-3
    random = np.random.default_rng(net.seed)

    def step(name, where, gradient):
        seen[name][where] += gradient**2
        getattr(net, name)[where] -= rate * gradient / np.sqrt(seen[name][where])

    for _ in range(max(4, min(60, steps // max(len(rows), 1)))):
        for at in random.permutation(len(rows)):
            features = rows[at]
            words = net.embedding[features].sum(axis=1)
            values = [np.ascontiguousarray(value.T) for value in net.windows(net.project(words))]
            starts = [value.argmax(axis=1) for value in values]
            pooled = np.array([value[range(net.filters), start] for value, start in zip(values, starts)])
            active = np.maximum(pooled + net.shift, 0)
            error = (_probability((active * net.output).sum() + net.bias) - labels[at]) * weight[at]
            if abs(error) < 1e-3:
                continue
            back = error * net.output * (active > 0)
            taps, touched = np.zeros_like(net.taps), {}
            for tap, (width, place) in enumerate(_TAPS):
                level = width - 1
                positions = starts[level] + place
                taps[tap] = (words[positions] * back[level][:, None]).T
                for position, gradient in zip(positions, (net.taps[tap] * back[level]).T):
                    touched[position] = touched.get(position, 0) + gradient
            step("output", ..., error * active)
            step("shift", ..., back)
            step("taps", ..., taps)
            for position, gradient in touched.items():
                step("embedding", features[position], gradient)
            net.embedding[0] = 0
            seen_bias += error**2
            net.bias -= rate * error / np.sqrt(seen_bias)
    return net


class Scorer:
    """Scores whole texts; remembers the projections of words it has met."""

    def __init__(self, net: ConvNet):
        self.net = net
        self._reset()

    def _reset(self):
        self.rows: dict[bytes, int] = {b"": 0}
        self.table = self.net.project(np.zeros((1, self.net.size), np.float32))

    def score(self, texts: list[bytes]) -> np.ndarray:
        if len(self.rows) > _WORDS:
            self._reset()
        known, before = self.rows, len(self.rows)
        rows = [[known.setdefault(word, len(known)) for word in _tokens(text)] for text in texts]
        if len(known) > before:
            new = [_features(word, self.net.buckets) for word in list(known)[before:]]
            added = self.net.project(self.net.embedding[np.array(new)].sum(axis=1))
            self.table = np.concatenate([self.table, added])
        return np.array([self._one(row) for row in rows])

    def _one(self, row: list[int]) -> float:
        places = np.array(row + [0] * (3 - len(row)))
        pooled = np.full(self.net.shift.shape, -np.inf, np.float32)
        for start in range(0, len(places) - 2, _SLICE):
            values = self.net.windows(self.table[places[start : start + _SLICE + 2]])
            pooled = np.maximum(pooled, [value.max(axis=0) for value in values])
        return float(_probability(self.net.logit(pooled)))


@dataclass
class ToxicityModel:
    """A trained network with the score from which each language counts as toxic."""

    net: ConvNet
    thresholds: dict[str, float]
    threshold: float


def _cut(scores: np.ndarray, labels: np.ndarray, otherwise: float) -> float:
    """The middle of the gap that gives the best F1; ``otherwise`` if a label is missing."""
    if not 0 < labels.sum() < len(labels):
        return otherwise
    order = np.argsort(-scores)
    scores, hits = scores[order], np.cumsum(labels[order])
    f1 = 2 * hits / (np.arange(1, len(labels) + 1) + labels.sum())
    best = int(f1.argmax())
    below = scores[best + 1] if best + 1 < len(scores) else 0.0
    return float(np.clip((scores[best] + below) / 2, 0.3, 0.9))


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, sample: tuple[int, int] = (1000, 2000), **options
) -> ToxicityModel:
    """Train on at most ``sample`` toxic and clean documents, chosen by a hash of their id.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1; other values are ignored).
    The bound on the sample makes it fit for the driver. A quarter of it is
    held back to set each language's threshold; a language without examples of
    both kinds there uses the threshold of all languages together. Without any
    label the network stays untrained.
    """
    chosen = None
    for label, size in zip((1, 0), sample):
        ids = labels.filter(F.col("toxic") == label).select("doc_id").distinct()
        ids = ids.join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
        ids = ids.orderBy(F.xxhash64("doc_id"), "doc_id").limit(size).withColumn("_toxic", F.lit(label))
        chosen = ids if chosen is None else chosen.unionByName(ids)
    rows = docs.select("doc_id", "text", "lang").join(chosen, "doc_id").dropDuplicates(["doc_id", "_toxic"])
    rows = sorted(rows.toLocalIterator(), key=lambda row: (xxhash.xxh3_64_intdigest(str(row.doc_id)), row._toxic))
    texts = [(row.text or "").encode() for row in rows]
    known = np.array([row._toxic for row in rows])
    held = np.arange(len(rows)) % 4 == 3
    net = train([text for text, out in zip(texts, held) if not out], list(known[~held]) if len(rows) else [], **options)
    scorer = Scorer(net)
    scores = scorer.score([text for text, out in zip(texts, held) if out])
    truth = known[held] if len(rows) else known
    threshold = _cut(scores, truth, 0.5)
    langs = np.array([row.lang or "" for row, out in zip(rows, held) if out])
    return ToxicityModel(
        net, {str(lang): _cut(scores[langs == lang], truth[langs == lang], threshold) for lang in set(langs)}, threshold
    )


def _judged(scorer: Scorer, model: ToxicityModel, batch: pa.RecordBatch) -> tuple[np.ndarray, list[float]]:
    """Score of each text, and the score from which it counts as toxic."""
    cuts = [model.thresholds.get(lang or "", model.threshold) for lang in batch.column("lang").to_pylist()]
    return scorer.score(utf8(batch.column("text"))), cuts


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Score every whole text; the language only selects the threshold.

    Returns ``doc_id``, ``score`` (0 to 1), ``threshold`` and ``toxic`` (score at
    or above it), one row per input row. Null and empty texts get the score of
    an empty text; an unknown or null language uses the common threshold.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(model.net)
        for whole in batches:
            for start in range(0, whole.num_rows, 256):
                batch = whole.slice(start, 256)
                scores, cuts = _judged(scorer, model, batch)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), pa.array(scores, pa.float64()), pa.array(cuts, pa.float64())],
                    ["doc_id", "score", "threshold"],
                )

    scored = docs.select(F.col("doc_id").cast("long"), "text", "lang").mapInArrow(score, "doc_id long, score double, threshold double")
    return scored.withColumn("toxic", F.col("score") >= F.col("threshold"))


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` without the rows judged toxic, all columns kept; each row is judged by itself, with or without an id."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(model.net)
        for whole in batches:
            for start in range(0, whole.num_rows, 256):
                batch = whole.slice(start, 256)
                yield batch.filter(pa.array(np.less(*_judged(scorer, model, batch))))

    return docs.mapInArrow(keep, docs.schema)
