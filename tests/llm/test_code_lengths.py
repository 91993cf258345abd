"""Context-tree weighting against a direct recursion over the tree."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from encore.llm.code_lengths import score_texts

DEPTH = 5


def _reference(training):
    """The probability of a text, from dictionaries of counts."""
    counts = Counter()
    for text in training:
        data = bytes(DEPTH) + text.encode() + b"\xff"
        for at in range(DEPTH, len(data)):
            for place in range(8):
                node, bit = (1 << place) | data[at] >> (8 - place), data[at] >> (7 - place) & 1
                for size in range(DEPTH + 1):
                    counts[data[at - size : at], node, bit] += 1
    contexts = {(context, node) for context, node, _ in counts}
    coded = {}

    def estimate(context, node):
        a, b = counts[context, node, 0], counts[context, node, 1]
        return math.lgamma(a + 0.5) + math.lgamma(b + 0.5) - math.lgamma(a + b + 1) - math.log(math.pi)

    def add(a, b):
        return max(a, b) + math.log1p(math.exp(-abs(a - b)))

    children = {}
    for context, node in contexts:
        if context:
            children.setdefault((context[1:], node), []).append((context, node))
    for context, node in sorted(contexts, key=lambda c: -len(c[0])):
        own = estimate(context, node)
        below = sum(coded[child] for child in children.get((context, node), []))
        coded[context, node] = own if len(context) == DEPTH else add(own, below) - math.log(2)

    def chance(context, size, node):
        part = context[DEPTH - size :]
        a, b = counts[part, node, 0], counts[part, node, 1]
        one = (b + 0.5) / (a + b + 1)
        if size == DEPTH:
            return one
        own = math.exp(estimate(part, node) - math.log(2) - coded.get((part, node), 0.0))
        return own * one + (1 - own) * chance(context, size + 1, node)

    def score(text):
        data, total = bytes(DEPTH) + text.encode() + b"\xff", 0.0
        for at in range(DEPTH, len(data)):
            for place in range(8):
                one = chance(data[at - DEPTH : at], 0, (1 << place) | data[at] >> (8 - place))
                total += math.log10(one if data[at] >> (7 - place) & 1 else 1 - one)
        return total

    return score


def test_scores_equal_the_recursion(corpus):
    pick = random.Random(1)
    rows = [" ".join(pick.choice(["the", "then", "Éa", "on", "x1"]) for _ in range(pick.randrange(1, 30))) for _ in range(60)]
    rows += [None, "", "new wörds!", "\0 a"]
    found = {r.doc_id: r for r in score_texts(corpus(rows), F.col("doc_id") % 3 > 0).collect()}
    training = [text or "" for at, text in enumerate(rows) if at % 3]
    score = _reference(training)
    size = sum(len(text.encode().split()) + 1 for text in training)
    for at, text in enumerate(rows):
        own = [*(text or "").encode().lower().split(), b" "]
        assert found[at].score == pytest.approx(score(text or ""), rel=1e-6)
        assert (found[at].n_tokens, found[at].n_known) == (len(own), sum(word in _words(training) for word in own))
        assert found[at].train_tokens == size


def _words(training):
    return {word for text in training for word in [*text.encode().lower().split(), b" "]}


def test_base_score(corpus):
    rows = ["a a B", "b c", "A z"]
    found = {r.doc_id: r for r in score_texts(corpus(rows), F.col("doc_id") < 2).collect()}
    assert found[2].base_score == pytest.approx(sum(math.log10((c + 1) / (7 + 5)) for c in (2, 0, 2)))


def test_nothing_to_learn_and_empty_table(corpus):
    found = score_texts(corpus([(None, "ab"), (None, "ab")]), F.lit(False)).collect()
    assert [r.score for r in found] == pytest.approx([24 * math.log10(0.5)] * 2)
    assert score_texts(corpus([]), F.lit(True)).count() == 0
