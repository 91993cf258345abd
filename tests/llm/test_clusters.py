"""Clusters equal those of a plain search that compares every vector with every centroid."""

import hashlib

import numpy as np
import pytest

from encore.llm.clusters import approach, cluster_vectors
from encore.llm.vectors import products, squared_distances

SCHEMA = "vec_id long, embedding array<float>, x string"


def _plain(rows, count, rounds, size):
    """Every vector against every centroid, in every round."""
    kept = [(i, [int(np.floor(256 * float(np.float32(c)))) for c in v]) for i, v, _ in rows
            if v is not None and len(v) == size and all(c is not None and np.isfinite(c) for c in v)]
    order = sorted(kept, key=lambda r: (r[0] is None, hashlib.sha256(f"2:{r[0]}".encode()).hexdigest(), r[1]))
    centroids = [v for _, v in order[:count]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centroids))

    for _ in range(rounds):
        places = [nearest(v)[1] for _, v in kept]
        for n in set(places):
            members = [v for (_, v), place in zip(kept, places) if place == n]
            centroids[n] = [sum(part) // len(members) for part in zip(*members)]
    return sorted(((i, *reversed(nearest(v))) for i, v in kept), key=str), centroids


def _rows(kind):
    pick = np.random.default_rng(5)
    middles = pick.normal(size=(6, 4)) * (3 if kind == "apart" else 0.1)
    rows = [(n, (middles[n % 6] + pick.normal(size=4) * 0.3).tolist(), "a") for n in range(300)]
    # Made-up faults: copies, ties, repeated and missing ids, and vectors that cannot take part.
    rows += [(n + 300, rows[0][1], None) for n in range(60)] + [(7, [0.0, 0.0, 0.0, 0.0], "b"), (None, [1.0, 1.0, 1.0, 1.0], "b")]
    return rows + [(400, None, ""), (401, [1.0], ""), (402, [1.0, None, 1.0, 1.0], ""), (403, [float("nan"), 1.0, 1.0, 1.0], ""),
                   (404, [float("inf"), 1.0, 1.0, 1.0], ""), (405, [], ""), (406, [1.0] * 5, "")]


@pytest.mark.parametrize("kind,count,rounds", [("apart", 6, 5), ("mixed", 12, 4), ("mixed", 1, 2), ("apart", 5, 0)])
def test_same_as_plain_search(spark, kind, count, rounds):
    rows = _rows(kind)
    found = cluster_vectors(spark.createDataFrame(rows, SCHEMA).repartition(3), count=count, rounds=rounds, size=4)
    members, centroids = _plain(rows, count, rounds, 4)
    assert sorted((tuple(row) for row in found.members.collect()), key=str) == members
    assert found.centroids.tolist() == centroids
    assert sum(found.inertia.values()) == sum(distance for _, _, distance in members)


def test_few_or_no_vectors(spark):
    table = spark.createDataFrame([(1, [0.5] * 4, ""), (2, [0.5] * 4, "")], SCHEMA)
    assert {tuple(r) for r in cluster_vectors(table, size=4).members.collect()} == {(1, 0, 0), (2, 0, 0)}
    none = cluster_vectors(table.limit(0), size=4)
    assert none.members.count() == 0 and not none.inertia and not len(none.centroids)


def test_no_point_of_a_sphere_sees_a_centroid_come_closer_than_stated():
    pick = np.random.default_rng(1)
    tighter = 0
    for _ in range(300):
        old = pick.normal(size=(2, 3)) * 5
        new = old + pick.normal(size=(2, 3)) * pick.choice([0, 0.5, 5])
        radius = np.abs(pick.normal(size=2)) * pick.choice([0.2, 2, 8])
        way = pick.normal(size=(2000, 3))
        points = old[0] + way / np.linalg.norm(way, axis=1)[:, None] * radius[0] * pick.random((2000, 1)) ** 0.1
        closer = np.linalg.norm(points - old[1], axis=1) - np.linalg.norm(points - new[1], axis=1)
        bound, drift = approach(old, new, radius)[0], np.linalg.norm(new[1] - old[1])
        assert closer.max() <= bound + 1e-9 and bound <= drift + 1e-9
        tighter += bound < 0.8 * drift
    assert tighter > 100


@pytest.mark.parametrize("top", [300, 1 << 26])
def test_products_and_distances_are_exact(top):
    pick = np.random.default_rng(2)
    one, other = pick.integers(-top, top, (5, 64)), pick.integers(-top, top, (7, 64))
    for i, a in enumerate(one.tolist()):
        for j, b in enumerate(other.tolist()):
            assert products(one, other)[i, j] == sum(p * q for p, q in zip(a, b))
            assert squared_distances(one, other)[i, j] == sum((p - q) ** 2 for p, q in zip(a, b))
