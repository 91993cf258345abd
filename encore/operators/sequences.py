"""Ordered segmentation of per-key event sequences (sessions, spells) that tolerates hot keys.

A window partitioned by user alone sends all of one user's events to one task;
a single user may hold a third of all rows. Instead each user's sequence is
cut into time buckets (one hour by default) and ordered only within a
(user, bucket) window. What a bucket needs from its past is carried in via a
small per-(user, bucket) summary table: the last event before the bucket, and
the start of the segment that is still open when the bucket begins.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

HOUR_MS = 3_600_000


def mark_segments(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    carry: Sequence[str],
    is_break: Callable[[dict[str, Column], dict[str, Column]], Column],
    bucket_ms: int = HOUR_MS,
    ts: str | None = None,
    start_name: str = "segment_start",
) -> DataFrame:
    """Add ``start_name``: the struct of ``order`` values of the first row of each row's segment.

    ``order`` lists the columns that order a key's rows (the first is the
    epoch-millisecond time used for bucketing unless ``ts`` is given).
    ``is_break(prev, cur)`` tells whether the current row starts a new segment,
    given dicts of the previous and current row's ``order`` and ``carry``
    columns; a key's first row always starts one.
    """
    ts = ts or order[0]
    cols = list(dict.fromkeys(list(order) + list(carry)))
    x = df.withColumn("_bucket", F.call_function("div", F.col(ts), F.lit(bucket_ms)))

    # Last row of each (key, bucket), then the last row of the previous non-empty bucket.
    last_in_bucket = x.groupBy(key, "_bucket").agg(F.max(F.struct(*[F.col(c) for c in cols])).alias("_last"))
    by_bucket = Window.partitionBy(key).orderBy("_bucket")
    carried_prev = last_in_bucket.select(key, "_bucket", F.lag("_last").over(by_bucket).alias("_prev_bucket_last"))
    x = x.join(carried_prev, [key, "_bucket"], "left")

    within = Window.partitionBy(key, "_bucket").orderBy(*order)
    first_in_bucket = F.row_number().over(within) == 1
    prev = {
        c: F.when(first_in_bucket, F.col(f"_prev_bucket_last.{c}")).otherwise(F.lag(c).over(within)) for c in cols
    }
    cur = {c: F.col(c) for c in cols}
    no_prev = first_in_bucket & F.col("_prev_bucket_last").isNull()
    x = x.withColumn("_is_start", no_prev | F.coalesce(is_break(prev, cur), F.lit(False)))

    pos = F.struct(*[F.col(c) for c in order])
    running = Window.partitionBy(key, "_bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    x = x.withColumn("_open_here", F.max(F.when(F.col("_is_start"), pos)).over(running))

    # Segment still open at the start of each bucket: the latest start of any earlier bucket.
    starts = x.groupBy(key, "_bucket").agg(F.max(F.when(F.col("_is_start"), pos)).alias("_last_start"))
    earlier = Window.partitionBy(key).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    open_before = starts.select(key, "_bucket", F.last("_last_start", ignorenulls=True).over(earlier).alias("_open_before"))
    x = x.join(open_before, [key, "_bucket"], "left")
    return x.withColumn(start_name, F.coalesce("_open_here", "_open_before")).drop(
        "_bucket", "_prev_bucket_last", "_is_start", "_open_here", "_open_before"
    )


def next_in_sequence(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    carry: Sequence[str],
    bucket_ms: int = HOUR_MS,
    ts: str | None = None,
    next_name: str = "next_row",
) -> DataFrame:
    """Add ``next_name``: a struct of ``carry`` values of the key's next row in ``order``.

    The next row is found with a window inside each (key, bucket); for a
    bucket's last row it is the first row of the key's next non-empty bucket,
    taken from a per-(key, bucket) summary. NULL for the key's last row.
    """
    ts = ts or order[0]
    cols = list(dict.fromkeys(list(order) + list(carry)))
    x = df.withColumn("_bucket", F.call_function("div", F.col(ts), F.lit(bucket_ms)))
    first_in_bucket = x.groupBy(key, "_bucket").agg(F.min(F.struct(*[F.col(c) for c in cols])).alias("_first"))
    by_bucket = Window.partitionBy(key).orderBy("_bucket")
    following = first_in_bucket.select(key, "_bucket", F.lead("_first").over(by_bucket).alias("_next_bucket_first"))
    x = x.join(following, [key, "_bucket"], "left")
    within = Window.partitionBy(key, "_bucket").orderBy(*order)
    nxt = F.struct(*[F.lead(c).over(within).alias(c) for c in carry])
    has_next_here = F.lead(F.lit(1)).over(within).isNotNull()
    from_next_bucket = F.struct(*[F.col(f"_next_bucket_first.{c}").alias(c) for c in carry])
    return x.withColumn(
        next_name,
        F.when(has_next_here, nxt).when(F.col("_next_bucket_first").isNotNull(), from_next_bucket),
    ).drop("_bucket", "_next_bucket_first")
