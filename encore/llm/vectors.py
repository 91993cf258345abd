"""Vectors as whole numbers, so that distances and products are exact and alike on every machine."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

#: Scaled components stay below this, so that 64-bit sums of their squares do too.
LARGEST = 1 << 26
_EXACT = float(1 << 53)  # whole numbers below this are exact as float64


def matrix(column: pa.Array, size: int) -> np.ndarray:
    """A list column without nulls, whose lists all have ``size`` items, as one row for each list."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def _scaled(column: str, size: int, scale: int, others: list[str]):
    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = pc.fill_null(pc.list_value_length(batch.column(column)), -1)
            batch = batch.filter(pc.equal(lengths, size))
            values = np.floor(matrix(batch.column(column).cast(pa.list_(pa.float64())), size) * scale)
            with np.errstate(invalid="ignore"):
                fits = (np.abs(values) < LARGEST).all(axis=1)  # false for NaN, which nulls have become
            whole = values[fits].astype(np.int32)
            places = pa.array(np.arange(len(whole) + 1, dtype=np.int32) * size)
            kept = batch.filter(pa.array(fits))
            yield pa.RecordBatch.from_arrays(
                [*(kept.column(name) for name in others), pa.ListArray.from_arrays(places, pa.array(whole.ravel()))],
                [*others, "x"],
            )

    return convert


def whole_vectors(rows: DataFrame, column: str, others: str, size: int, scale: int = 256) -> DataFrame:
    """``others`` (columns with their types) and ``x``, each component as floor(scale * component).

    Rows are left out if the vector is null, has another length than ``size``,
    has a null, infinite or NaN component, or one of ``LARGEST`` or more once scaled.
    """
    names = [part.split()[0] for part in others.split(",")]
    return rows.selectExpr(*(f"CAST({part.split()[0]} AS {part.split()[1]})" for part in others.split(",")), f"`{column}`").mapInArrow(
        _scaled(column, size, scale, names), f"{others}, x array<int>"
    )


def products(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Inner products of all rows of two whole-number matrices, exact.

    Floating-point multiplication is many times faster and still exact while
    no sum can reach 2 ** 53.
    """
    top = [float(np.abs(m).max(initial=0)) for m in (one, other)]
    kind = np.float64 if top[0] * top[1] * one.shape[1] < _EXACT else np.int64
    return (one.astype(kind) @ other.astype(kind).T).astype(np.int64)


def squared_distances(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Squared distances of all rows of two whole-number matrices, exact."""
    squares = [np.einsum("ij,ij->i", m, m, dtype=np.int64) for m in (one, other)]
    return squares[0][:, None] - 2 * products(one, other) + squares[1]
