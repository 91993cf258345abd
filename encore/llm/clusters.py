"""Clusters of vectors around moving centroids, most vectors checked against their own centroid only.

Every vector remembers a lower bound of its distance to all other centroids.
When centroids move, a bound must give way by as much as any of them can have
come closer. A centroid comes closer by its whole way only to points straight
ahead of it. A cluster is a sphere around its old centroid, and in the plane
through that centre and the way, the sphere is seen from the way's middle under
a certain angle: the cosine of the least angle to a point of the sphere bounds
the share of the way that counts. A vector nearer to its own centroid than its
bound stays where it is; the others are compared with every centroid.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.llm.grams import written
from encore.llm.vectors import matrix, squared_distances, whole_vectors

_STATE = "vec_id long, x array<int>, cluster int, distance long, others double"
_MARGIN = 1e-9  # covers the rounding of roots and cosines, relative to the lengths involved


@dataclass(frozen=True)
class Clusters:
    """``members`` has vec_id, cluster and squared distance; row n of ``centroids`` is the centre of cluster n."""

    members: DataFrame
    centroids: np.ndarray
    inertia: dict[int, int]  # squared distances summed over each cluster that has members


def approach(old: np.ndarray, new: np.ndarray, radius: np.ndarray) -> np.ndarray:
    """How much closer any other centroid can have come to a point of each cluster.

    Points of cluster i lie within ``radius[i]`` of ``old[i]``. Centroids moved
    from ``old`` to ``new``. The result is at most the longest way among the other
    centroids, and negative where all of them have moved away.
    """
    way = np.linalg.norm(new - old, axis=1)
    ahead = np.divide(new - old, way[:, None], out=np.zeros_like(old), where=way[:, None] > 0)
    middle = (old + new) / 2
    far = np.linalg.norm(old[:, None] - middle, axis=2)
    along = np.einsum("ijd,jd->ij", old[:, None] - middle, ahead)
    reach = radius[:, None]
    outside = far > reach
    safe = np.where(outside, far, 1)
    angle = np.arccos(np.clip(along / safe, -1, 1)) - np.arcsin(np.clip(np.where(outside, reach / safe, 0), 0, 1))
    share = np.where(outside, np.cos(np.maximum(angle, 0)), 1)
    # Wholly behind the middle: every point has seen the centroid leave.
    behind = along + reach < 0
    share = np.where(behind, (along + reach) / np.maximum(far + reach + way / 2, 1e-300), share)
    closer = way * share
    np.fill_diagonal(closer, -np.inf)
    return closer.max(axis=1)


def _assign(centroids: np.ndarray, closer: np.ndarray | None):
    """Map vectors to their nearest centroid; ``closer`` is null where nothing is known of them yet."""
    size = centroids.shape[1]
    gaps = np.sqrt(squared_distances(centroids, centroids).astype(float))
    np.fill_diagonal(gaps, np.inf)
    gaps = gaps.min(axis=1)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = matrix(batch.column("x"), size).astype(np.int64)
            if closer is None:
                cluster, distance = np.zeros(len(x), np.int32), np.zeros(len(x), np.int64)
                others = np.zeros(len(x))
                unsure = np.arange(len(x))
            else:
                cluster = batch.column("cluster").to_numpy().copy()
                apart = x - centroids[cluster]
                distance = np.einsum("ij,ij->i", apart, apart)
                own = np.sqrt(distance.astype(float))
                others = batch.column("others").to_numpy() - closer[cluster]
                others = np.maximum(others, gaps[cluster] - own)
                others -= _MARGIN * (1 + own + np.where(np.isfinite(others), np.abs(others), 0))
                unsure = np.flatnonzero(~(own < others))
            if len(unsure):
                near = squared_distances(x[unsure], centroids)
                best = near.argmin(axis=1)  # the first of equals
                at = np.arange(len(unsure))
                cluster[unsure], distance[unsure] = best, near[at, best]
                near[at, best] = np.iinfo(np.int64).max
                others[unsure] = np.sqrt(near.min(axis=1).astype(float)) if len(centroids) > 1 else np.inf
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), batch.column("x"), pa.array(cluster, pa.int32()), pa.array(distance), pa.array(others)],
                ["vec_id", "x", "cluster", "distance", "others"],
            )

    return assign


def first_centroids(points: DataFrame, count: int, seed: int) -> np.ndarray:
    """The ``count`` vectors whose ids come first in the order of their SHA-256 after ``seed:``.

    Vectors without an id come last. Of equal ids the smaller vector comes first.
    """
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    rows = points.orderBy(order.asc_nulls_last(), "x").limit(count).select("x").collect()
    return np.array([row.x for row in rows], np.int64)


def cluster_vectors(
    vectors: DataFrame, count: int = 40, rounds: int = 5, seed: int = 2, size: int = 64, column: str = "embedding"
) -> Clusters:
    """Group vectors around ``count`` centroids that move ``rounds`` times.

    Works on whole numbers, floor(256 * component). In each round every vector
    goes to the nearest centroid (squared Euclidean distance, of equals the one
    with the smaller number), and then every centroid with members moves to the floor of
    their mean. At the end vectors are assigned once more.

    Vectors that are null, of another length than ``size``, or hold a null, NaN,
    infinite or huge component (see :mod:`encore.llm.vectors`) are left out. Rows
    without an id or with a repeated one are grouped like any other. With fewer
    vectors than ``count`` there are fewer clusters; an empty table has none.

    Vectors stay where they are: each round sends one sum for each cluster to the
    driver. Two rounds at most are kept in memory or on local disk, and a lost
    executor's share is computed again from the table.
    """
    points = whole_vectors(vectors, column, "vec_id long", size)
    centroids = first_centroids(points, count, seed)
    if not len(centroids):
        members = points.selectExpr("vec_id", "CAST(0 AS INT) AS cluster", "CAST(0 AS LONG) AS distance")
        return Clusters(members, np.zeros((0, size), np.int64), {})
    sums = [F.sum(F.col("x")[i]) for i in range(size)]
    state, closer = points.mapInArrow(_assign(centroids, None), _STATE), None
    for _ in range(rounds):
        state.persist(StorageLevel.MEMORY_AND_DISK)
        found = state.groupBy("cluster").agg(F.count(F.lit(1)), F.max("distance"), *sums).collect()
        if closer is not None:
            before.unpersist()
        moved, radius = centroids.copy(), np.zeros(len(centroids))
        for cluster, members, farthest, *total in found:
            moved[cluster] = [part // members for part in total]
            radius[cluster] = np.sqrt(farthest)
        closer = approach(centroids.astype(float), moved.astype(float), radius * (1 + _MARGIN))
        before, centroids = state, moved
        state = before.mapInArrow(_assign(centroids, closer), _STATE)
    members = written(state.select("vec_id", "cluster", "distance"))
    if closer is not None:
        before.unpersist()
    inertia = members.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(19,0)"))).collect()
    return Clusters(members, centroids, {cluster: int(total) for cluster, total in inertia})


def centroid_digest(centroid: np.ndarray) -> str:
    """SHA-256 of a centroid's components, written in decimal with commas between."""
    return hashlib.sha256(",".join(map(str, centroid.tolist())).encode()).hexdigest()
