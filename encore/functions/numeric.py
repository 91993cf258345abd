"""Whole-number storage of measurements.

The hourly profile stores durations and coordinates as ``numeric(18,0)``, which
keeps only the nearest whole number, halves rounded away from zero.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WHOLE = "decimal(18,0)"


def round_whole(c: str | Column) -> Column:
    """Round to a whole number, halves away from zero, as ``decimal(18,0)``."""
    c = F.col(c) if isinstance(c, str) else c
    return F.round(c, 0).cast(WHOLE)
