"""A cover tree for inner products: exact searches that skip what cannot matter.

Vectors of different lengths get one more component, so that all of them lie on
one sphere. There, an inner product with a query depends on the angle between
both alone, and a node that covers its vectors within some angle bounds all
their products from both sides. Deeper levels cover smaller angles. A search
goes down into the most promising child first and leaves out every node that is
outside the wanted scores or cannot beat what was found.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np

from encore.llm.vectors import products

_LEAF = 64  # vectors that are compared one by one
_SHRINK = 0.6  # a level's covering radius to that of the level above
_MARGIN = 1e-6  # radians; covers rounding
_ROWS = 512  # queries compared with a leaf at once
_NONE = -np.iinfo(np.int64).max  # the score where nothing was found yet; no real one is as low


@dataclass
class Node:
    """Some rows of the tree's vectors, all within ``angle`` of the row ``centre``."""

    centre: int
    angle: float
    rows: np.ndarray
    children: list[Node] = field(default_factory=list)


class CoverTree:
    """``vectors`` (whole numbers) with one ``id`` and ``label`` each; ids are ascending."""

    def __init__(self, vectors: np.ndarray, ids: np.ndarray, labels: np.ndarray):
        self.vectors, self.ids, self.labels = vectors, ids, labels
        squares = np.einsum("ij,ij->i", vectors.astype(float), vectors.astype(float))
        self.length = float(np.sqrt(squares.max(initial=0))) or 1.0
        rest = np.sqrt(np.maximum(self.length**2 - squares, 0))
        self._points = np.column_stack([vectors, rest]) / self.length
        self.seen = 0  # vectors compared with queries so far
        self.root = self._node(0, np.arange(len(vectors))) if len(vectors) else None

    def _node(self, centre: int, rows: np.ndarray) -> Node:
        away = np.linalg.norm(self._points[rows] - self._points[centre], axis=1)
        radius = away.max()
        node = Node(centre, 2 * float(np.arcsin(min(radius / 2, 1))) + _MARGIN, rows)
        if len(rows) > _LEAF and radius > 1e-6:
            node.children = [self._node(*part) for part in self._covered(rows, radius * _SHRINK)]
        return node

    def _covered(self, rows: np.ndarray, radius: float) -> list[tuple[int, np.ndarray]]:
        """Split rows into balls of ``radius`` around some of them; nothing if that takes too many balls.

        Where vectors lie evenly in many dimensions, every ball would hold a vector
        or two. Such a node stays whole, and a search reads it in one go.
        """
        parts, left = [], rows
        most = 2 * int(np.sqrt(len(rows)))
        while len(left):
            if len(parts) == most:
                return []
            near = np.linalg.norm(self._points[left] - self._points[left[0]], axis=1) <= radius
            near[0] = True
            parts.append((int(left[0]), left[near]))
            left = left[~near]
        return parts

    def search(self, queries: np.ndarray, labels: np.ndarray, same: bool, low: np.ndarray, high: np.ndarray, count: int) -> Best:
        """The ``count`` best vectors for each query within each of its windows of scores.

        A score is the inner product; the window ``w`` of query ``q`` allows those
        from ``low[q, w]`` to ``high[q, w]``. Of equal scores the smaller id comes first.
        ``same`` asks for vectors with the query's label, otherwise they must have another one.
        """
        best = Best(low, high, count)
        if self.root is not None:
            lengths = np.linalg.norm(queries.astype(float), axis=1)
            self._descend(self.root, np.arange(len(queries)), queries, lengths, labels, same, best)
        return best

    def _descend(self, node, chosen, queries, lengths, labels, same, best) -> None:
        if not node.children:
            for first in range(0, len(chosen), _ROWS):
                some = chosen[first : first + _ROWS]
                scores = products(queries[some], self.vectors[node.rows])
                fits = (labels[some][:, None] == self.labels[node.rows]) == same
                best.offer(some, scores, fits, self.ids[node.rows])
            self.seen += len(chosen) * len(node.rows)
            return
        centres = self._points[[child.centre for child in node.children], :-1]
        scale = np.maximum(lengths[chosen], 1e-300)[:, None]
        angles = np.arccos(np.clip(queries[chosen] @ centres.T / scale, -1, 1))
        covered = np.array([child.angle for child in node.children])
        reach = lengths[chosen][:, None] * self.length
        upper = reach * np.cos(np.maximum(angles - covered, 0)) + 0.5
        lower = reach * np.cos(np.minimum(angles + covered, np.pi)) - 0.5
        order = np.argsort(-upper, axis=1)
        at = np.arange(len(chosen))
        for turn in order.T:  # every query visits its most promising child first
            open_ = best.wants(chosen, lower[at, turn], upper[at, turn])
            for child in np.unique(turn[open_]):
                self._descend(node.children[child], chosen[open_ & (turn == child)], queries, lengths, labels, same, best)


class Best:
    """The best scores found so far for each query and window, best first."""

    def __init__(self, low: np.ndarray, high: np.ndarray, count: int):
        self.low, self.high, self.count = low, high, count
        self.scores = np.full((*low.shape, count), _NONE)
        self.ids = np.full((*low.shape, count), np.iinfo(np.int64).max)

    def wants(self, queries: np.ndarray, lower: np.ndarray, upper: np.ndarray) -> np.ndarray:
        """Which queries can still gain from scores between ``lower`` and ``upper``.

        A score equal to the last one found may belong to a smaller id, so it counts.
        """
        least = np.maximum(self.low[queries], self.scores[queries, :, -1])
        return ((upper[:, None] >= least) & (lower[:, None] <= self.high[queries]) & (least <= self.high[queries])).any(axis=1)

    def offer(self, queries: np.ndarray, scores: np.ndarray, fits: np.ndarray, ids: np.ndarray) -> None:
        """Take what is better from ``scores``, one row for each query and one column for each id."""
        for window in range(self.low.shape[1]):
            least = np.maximum(self.low[queries, window], self.scores[queries, window, -1])
            good = fits & (scores >= least[:, None]) & (scores <= self.high[queries, window][:, None])
            row, column = np.nonzero(good)
            if not len(row):
                continue
            known = np.repeat(np.arange(len(queries)), self.count)
            rows = np.concatenate([row, known])
            values = np.concatenate([scores[row, column], self.scores[queries, window].ravel()])
            names = np.concatenate([ids[column], self.ids[queries, window].ravel()])
            order = np.lexsort([names, -values, rows])
            rows, values, names = rows[order], values[order], names[order]
            place = np.arange(len(rows)) - np.searchsorted(rows, rows)
            kept = place < self.count
            self.scores[queries[rows[kept]], window, place[kept]] = values[kept]
            self.ids[queries[rows[kept]], window, place[kept]] = names[kept]

    def found(self) -> Iterator[tuple[int, int, int, int]]:
        """(query, window, id, score) of everything found."""
        for query, window, place in zip(*np.nonzero(self.scores > _NONE)):
            yield int(query), int(window), int(self.ids[query, window, place]), int(self.scores[query, window, place])
