"""Hard negatives: vectors of another label that score almost as high as a positive.

Candidates are dealt into blocks, and each block is searched through a cover
tree of its own. Anchors visit every block twice: first for their positives,
then for negatives in a window below each positive's score. What the blocks
find is merged with a few rows for each anchor.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from encore.llm.cover_tree import CoverTree
from encore.llm.grams import written
from encore.llm.vectors import matrix, whole_vectors

_FOUND = "anchor_id long, positive_id long, positive_score long, other_id long, score long"
_BLOCK = 16_384  # vectors in a block, on average; anchors are grouped alike
_ALL = np.iinfo(np.int64).max


def _tree(block: pa.Table, size: int) -> CoverTree:
    block = block.sort_by("vec_id")
    return CoverTree(
        matrix(block.column("x").combine_chunks(), size).astype(np.int64), block.column("vec_id").to_numpy(), block.column("label").to_numpy()
    )


def _rows(rows: list[tuple]) -> pa.Table:
    columns = list(zip(*rows)) or [[]] * 5
    return pa.table([pa.array(column, pa.int64()) for column in columns], [part.split()[0] for part in _FOUND.split(", ")])


def _positives(size: int, count: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """The best vectors of the anchor's own label in a block, itself left out."""

    def search(block: pa.Table, anchors: pa.Table) -> pa.Table:
        if not block.num_rows or not anchors.num_rows:
            return _rows([])
        names = anchors.column("a_vec_id").to_pylist()
        everything = np.full((len(names), 1), _ALL)
        # One more than asked for, as the anchor may find itself.
        best = _tree(block, size).search(
            matrix(anchors.column("a_x").combine_chunks(), size).astype(np.int64), anchors.column("a_label").to_numpy(), True,
            -everything, everything, count + 1,
        )
        return _rows([(names[q], None, None, other, score) for q, _, other, score in best.found() if other != names[q]])

    return search


def _negatives(size: int, count: int, least: int, most: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """The best vectors of other labels in a block within the window below each positive."""

    def search(block: pa.Table, anchors: pa.Table) -> pa.Table:
        if not block.num_rows or not anchors.num_rows:
            return _rows([])
        names, positives = anchors.column("a_vec_id").to_pylist(), anchors.column("a_positives").to_pylist()
        windows = max(map(len, positives))
        low, high = np.full((len(names), windows), 1), np.zeros((len(names), windows), np.int64)  # nothing fits these
        for q, found in enumerate(positives):
            for w, positive in enumerate(found):
                low[q, w], high[q, w] = -(-least * positive["score"] // 100), most * positive["score"] // 100
        best = _tree(block, size).search(
            matrix(anchors.column("a_x").combine_chunks(), size).astype(np.int64), anchors.column("a_label").to_numpy(), False,
            low, high, count,
        )
        return _rows([
            (names[q], positives[q][w]["id"], positives[q][w]["score"], other, score) for q, w, other, score in best.found()
        ])

    return search


def _block(count: int, salt: int) -> Column:
    return F.pmod(F.xxhash64(F.lit(salt), "vec_id"), F.lit(count))


def _search(candidates: DataFrame, anchors: DataFrame, blocks: int, groups: int, search: Callable) -> DataFrame:
    """Run ``search`` for every block of candidates with every group of anchors."""
    dealt = candidates.withColumn("_block", _block(blocks, 0)).withColumn("_group", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))))
    asked = anchors.withColumn("_group", _block(groups, 1).cast("int")).withColumn(
        "_block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long")))
    )
    # Both sides may come from one table; new names for one side's columns keep Spark from mixing them up.
    asked = asked.toDF(*(f"a_{name}" for name in asked.columns))
    return dealt.groupBy("_block", "_group").cogroup(asked.groupBy("a__block", "a__group")).applyInArrow(search, _FOUND)


def _first(found: DataFrame, by: list[str], count: int) -> DataFrame:
    """The best ``count`` rows of each group, with their ``rank``; the blocks gave a few rows each."""
    order = Window.partitionBy(*by).orderBy(F.col("score").desc(), "other_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= count)


def mine_hard_negatives(
    vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 3, least: int = 50, most: int = 95,
    size: int = 64, column: str = "embedding", block: int = _BLOCK,
) -> DataFrame:
    """For each anchor and each of its best positives, the best negatives that score a little lower.

    ``vectors`` has ``vec_id``, ``label`` and the vector ``column``; ``anchors`` is a
    condition over ``vec_id`` and ``label``. Scores are inner products of
    floor(256 * component). Positives are the ``positives`` best other vectors with
    the anchor's label. Negatives have another label and between ``least`` and ``most``
    percent of the positive's score. Equal scores are ordered by ``vec_id``.

    Returns anchor_id, positive_id, rank, negative_id, positive_score and
    negative_score. An anchor without positives, and a positive without a vector in
    its window (always so if its score is negative), have no rows.

    Rows without id or label take no part, nor do vectors that are null, of another
    length than ``size``, or hold a null, NaN, infinite or huge component. Of rows that
    repeat an id, the one with the greatest label and vector counts. An empty table gives no rows.
    """
    usable = whole_vectors(vectors, column, "vec_id long, label long", size).filter("vec_id IS NOT NULL AND label IS NOT NULL")
    items = written(usable.groupBy("vec_id").agg(F.max(F.struct("label", "x")).alias("_r")).select("vec_id", "_r.label", "_r.x"))
    chosen = items.filter(anchors)
    blocks, groups = (max(1, -(-table.count() // block)) for table in (items, chosen))
    own = _first(_search(items, chosen, blocks, groups, _positives(size, positives)), ["anchor_id"], positives)
    listed = own.groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.collect_list(F.struct(F.col("other_id").alias("id"), "score")).alias("positives")
    )
    found = _search(items, written(chosen.join(listed, "vec_id")), blocks, groups, _negatives(size, negatives, least, most))
    return _first(found, ["anchor_id", "positive_id"], negatives).select(
        "anchor_id", "positive_id", "rank", F.col("other_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
