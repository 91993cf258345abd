"""Top-k with ties, without a global sort.

``rank() OVER (ORDER BY v DESC)`` with no partition sends every row to one
task. Here the k-th largest value is found with a distributed ``limit`` (each
task keeps its own top k, then the tops are merged), every row at or above it
is kept, and ranks are computed over the distinct kept values, of which there
are at most k.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from encore.session import ensure_checkpoint_dir


def top_k_with_ties(df: DataFrame, value: str, k: int, rank_name: str = "rank") -> DataFrame:
    """Rows whose rank by ``value`` (descending) is at most ``k``; ties at the boundary kept.

    rank is 1 plus the number of rows with a larger value. NULL values are not ranked.
    The input (typically one aggregated row per key) is checkpointed once, so
    finding the threshold, keeping rows and ranking them do not recompute it.
    """
    ensure_checkpoint_dir(df.sparkSession)
    ranked_input = df.filter(F.col(value).isNotNull()).checkpoint(eager=True)
    threshold = ranked_input.orderBy(F.col(value).desc()).limit(k).agg(F.min(value)).scalar()
    kept = ranked_input.filter(F.col(value) >= threshold)
    # At most k distinct values are kept, so this table is bounded by k rows.
    per_value = kept.groupBy(value).agg(F.count(F.lit(1)).alias("_n"))
    ahead = F.coalesce(
        F.sum("_n").over(Window.orderBy(F.col(value).desc()).rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0),
    )
    ranks = per_value.select(value, (ahead + 1).cast("int").alias(rank_name))
    return kept.join(F.broadcast(ranks), value)
