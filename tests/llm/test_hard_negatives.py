"""Hard negatives equal those of a search through all vectors."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from encore.llm.cover_tree import CoverTree
from encore.llm.hard_negatives import mine_hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, rank string, _block int"


def _plain(rows, every, positives=5, negatives=3):
    items = {}
    for vec_id, vector, label, *_ in rows:
        if None in (vec_id, vector, label) or len(vector) != 3 or not all(c is not None and np.isfinite(c) for c in vector):
            continue
        items[vec_id] = max(items.get(vec_id, (label, [])), (label, [int(np.floor(256 * float(np.float32(c)))) for c in vector]))
    found = []
    for anchor, (label, x) in items.items():
        if anchor % every:
            continue
        scores = sorted((-sum(a * b for a, b in zip(x, y)), other, kind) for other, (kind, y) in items.items() if other != anchor)
        for score, positive, _ in [s for s in scores if s[2] == label][:positives]:
            fits = [s for s in scores if s[2] != label and 50 * -score <= 100 * -s[0] <= 95 * -score]
            found += [(anchor, positive, rank + 1, s[1], -score, -s[0]) for rank, s in enumerate(fits[:negatives])]
    return sorted(found)


def _rows(kind, count=400):
    pick = np.random.default_rng(4)
    middles = pick.normal(size=(8, 3))
    rows = [
        (n, ((middles[n % 8] if kind == "groups" else 0) + pick.normal(size=3) * 0.2 * (1 + n % 3)).tolist(), int(pick.integers(4)), "", 0)
        for n in range(count)
    ]
    # Made-up faults: many copies of one vector, zeros, repeated ids, and rows that cannot take part.
    rows += [(n, rows[5][1], n % 4, None, 0) for n in range(count, count + 150)] + [(20, [2.0, 0.0, 0.0], 1, "", 0)]
    rows += [(1000 + n, [0.0] * 3, n % 2, "", 0) for n in range(0, 20, 5)] + [(None, [1.0] * 3, 1, "", 0), (1100, [1.0] * 3, None, "", 0)]
    return rows + [(1110, None, 1, "", 0), (1120, [1.0, None, 1.0], 1, "", 0), (1130, [float("nan")] * 3, 1, "", 0), (1140, [1.0], 1, "", 0)]


@pytest.mark.parametrize("kind,block", [("groups", 10_000), ("groups", 100), ("even", 200)])
def test_same_as_plain_search(spark, kind, block):
    rows = _rows(kind)
    table = spark.createDataFrame(rows, SCHEMA).repartition(3)
    found = mine_hard_negatives(table, F.col("vec_id") % 5 == 0, size=3, block=block)
    assert sorted(map(tuple, found.collect())) == _plain(rows, 5)


def test_small_and_empty_tables(spark):
    table = spark.createDataFrame([(0, [1.0] * 3, 1, "", 0), (1, [1.0] * 3, 1, "", 0), (2, [0.8] * 3, 2, "", 0)], SCHEMA)
    assert [tuple(r) for r in mine_hard_negatives(table, F.col("vec_id") == 0, size=3).collect()] == [(0, 1, 1, 2, 196608, 156672)]
    assert mine_hard_negatives(table, F.col("vec_id") == 2, size=3).count() == 0
    assert mine_hard_negatives(table.limit(0), F.col("vec_id") == 0, size=3).count() == 0


def test_tree_skips_most_vectors_where_they_form_groups():
    pick = np.random.default_rng(6)
    middles = pick.normal(size=(40, 32))
    group = pick.integers(40, size=4000)
    vectors = np.floor(256 * (middles[group] + 0.05 * pick.normal(size=(4000, 32)))).astype(np.int64)
    tree = CoverTree(vectors, np.arange(4000), group)
    queries = vectors[:50]
    open_ = np.full((50, 1), np.iinfo(np.int64).max)
    best = tree.search(queries, group[:50], True, -open_, open_, 3)
    scores = np.where(group[:50][:, None] == group, queries @ vectors.T, -(1 << 60))
    assert (best.scores[:, 0] == -np.sort(-scores, axis=1)[:, :3]).all()
    assert tree.seen < 0.3 * 50 * 4000
