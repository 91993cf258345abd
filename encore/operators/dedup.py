"""De-duplication, distinct values and counting.

Every operator here is an aggregation, so Spark combines map-side before the
shuffle: a key that holds a third of all rows is reduced inside each input
task and reaches the final stage as one partial row per task, never as one
huge group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def distinct_rows(df: DataFrame) -> DataFrame:
    """Rows equal in every column collapse to one; NULLs compare equal."""
    return df.distinct()


def distinct_parts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``columns`` of the distinct rows of ``df``, which are equal only if all their columns are.

    Whole rows are not shuffled, only ``columns`` and two 64-bit hashes of the row.
    """
    # Hashes pass over NULL, so where a row has NULLs is hashed as well.
    nulls = [F.col(f"`{c}`").isNull() for c in df.columns]
    values = [F.col(f"`{c}`") for c in df.columns]
    hashes = [F.xxhash64(*values, *nulls).alias("_row1"), F.xxhash64(F.lit(1), *nulls, *values).alias("_row2")]
    return df.select(*columns, *hashes).distinct().select(*columns)


def distinct_values(df: DataFrame, column: str) -> DataFrame:
    """The distinct values of one column, NULL included once."""
    return df.select(column).distinct()


def first_by_order(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Keep one row per key: the first by ``order`` ascending, NULLs first.

    Implemented as ``min`` over a struct of the order columns followed by all
    remaining columns, so the survivor is repeatable (it does not depend on
    partitioning or arrival order) and the operator aggregates partially
    instead of sorting a whole key group in one task. Text compares by code
    point, as Spark orders UTF-8 bytes.
    """
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys and c not in order]
    packed = F.struct(*[F.col(c) for c in list(order) + rest]).alias("_first")
    picked = df.groupBy(*keys).agg(F.min(packed).alias("_first"))
    return picked.select(*[F.col(c) for c in keys], *[F.col(f"_first.{c}").alias(c) for c in list(order) + rest]).select(*df.columns)


def one_per_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep one whole row per key; which one is open, but it is always a real row.

    Uses :func:`first_by_order` over all non-key columns, which keeps the
    survivor stable across reruns.
    """
    return first_by_order(df, keys, [c for c in df.columns if c not in keys])


def count_rows(df: DataFrame, name: str) -> DataFrame:
    """One row: ``table_name`` and ``row_count``, repeated rows counted each time."""
    return df.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(name).alias("table_name"), "row_count"
    )


def count_where(df: DataFrame, predicates: dict[str, Column]) -> DataFrame:
    """One row with one count per named predicate; a NULL predicate is not met."""
    return df.agg(*[F.count_if(F.coalesce(p, F.lit(False))).alias(n) for n, p in predicates.items()])
