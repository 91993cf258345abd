"""Listening sessions: logged sessions, inactivity-gap sessions, shared session numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from encore.functions.clock import millis_time
from encore.operators.dedup import distinct_parts
from encore.operators.graph import connected_components, star_edges
from encore.operators.sequences import HOUR_MS
from encore.plans.staging import analytic_user_id, is_play

GAP_MS = 30 * 60 * 1000


def _users_of_distinct_rows(logs: DataFrame, columns: list[str]) -> DataFrame:
    rows = distinct_parts(logs.filter(analytic_user_id().isNotNull()), ["userId", *columns])
    return rows.withColumn("user_id", analytic_user_id())


def session_summary(logs: DataFrame) -> DataFrame:
    """Per (user, logged session number): span, events, plays and distinct songs played."""
    rows = _users_of_distinct_rows(logs.filter(F.col("sessionId").isNotNull()), ["sessionId", "ts", "page", "song"])
    return rows.groupBy("user_id", F.col("sessionId").alias("session_id")).agg(
        F.min("ts").alias("_first"),
        F.max("ts").alias("_last"),
        F.count(F.lit(1)).alias("events"),
        F.count_if(is_play()).alias("plays"),
        F.countDistinct(F.when(is_play(), F.col("song"))).alias("distinct_songs"),
    ).select(
        "user_id", "session_id",
        millis_time("_first").alias("first_at"), millis_time("_last").alias("last_at"),
        "events", "plays", "distinct_songs",
        ((F.col("_last") - F.col("_first")) / F.lit(1000.0)).alias("seconds"),
    )


def gap_sessions(logs: DataFrame, gap_ms: int = GAP_MS, bucket_ms: int = HOUR_MS) -> DataFrame:
    """Sessions rebuilt from event times: a new one after more than ``gap_ms`` of inactivity.

    Events are ordered only inside (user, hour) buckets, once: each bucket is
    cut into local pieces at its inner gaps, and each piece is reduced to a
    partial session (first and last time, events, plays). Only these partials,
    about one per session and bucket, are stitched across buckets: a bucket's
    first piece continues the previous bucket's last session unless the gap
    before it exceeds ``gap_ms``. A user with a third of all events never meets
    a single task, and the events are not revisited after the first pass.
    """
    rows = _users_of_distinct_rows(logs, ["ts", "page", "sessionId"]).select(
        "user_id", "ts", "page", "sessionId",
        F.call_function("div", F.col("ts"), F.lit(bucket_ms)).alias("_bucket"),
    )
    within = Window.partitionBy("user_id", "_bucket").orderBy("ts")
    prev = F.lag("ts").over(within)
    rows = rows.withColumn("_cut", prev.isNull() | ((F.col("ts") - prev) > gap_ms))
    running = within.rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumn("_piece", F.max(F.when(F.col("_cut"), F.col("ts"))).over(running))
    keys = ["user_id", "_bucket", "_piece"]
    # The session numbers of a piece are few (one user within one hour), so they travel as a set.
    pieces = rows.groupBy(*keys).agg(
        F.max("ts").alias("_last"), F.count(F.lit(1)).alias("_events"), F.count_if(is_play()).alias("_plays"),
        F.collect_set("sessionId").alias("_numbers"),
    )

    # Stitch over the partials: is each bucket's first piece a real session start?
    buckets = pieces.groupBy("user_id", "_bucket").agg(
        F.min("_piece").alias("_first"), F.max("_last").alias("_bucket_last")
    )
    by_bucket = Window.partitionBy("user_id").orderBy("_bucket")
    gap_before = F.col("_first") - F.lag("_bucket_last").over(by_bucket)
    buckets = buckets.withColumn("_first_is_start", F.coalesce(gap_before > gap_ms, F.lit(True)))
    resolved = pieces.join(buckets, ["user_id", "_bucket"])
    real = (F.col("_piece") != F.col("_first")) | F.col("_first_is_start")
    resolved = resolved.withColumn("_real", F.when(real, F.col("_piece")))
    # The start of the session a continuing piece belongs to: the latest real start before it.
    in_order = Window.partitionBy("user_id").orderBy("_piece").rowsBetween(Window.unboundedPreceding, 0)
    resolved = resolved.withColumn("_start", F.last("_real", ignorenulls=True).over(in_order))
    sessions = resolved.groupBy("user_id", "_start").agg(
        F.max("_last").alias("_end"), F.sum("_events").alias("events"), F.sum("_plays").alias("plays"),
    )
    # Counted as rows: a session that never pauses may run through any number of session numbers.
    numbers = resolved.select("user_id", "_start", F.explode("_numbers").alias("_number")).groupBy(
        "user_id", "_start"
    ).agg(F.countDistinct("_number").alias("_distinct"))
    sessions = sessions.join(numbers, ["user_id", "_start"], "left").withColumn(
        "session_numbers", F.coalesce("_distinct", F.lit(0))
    )
    return sessions.select(
        "user_id",
        millis_time("_start").alias("started_at"),
        millis_time("_end").alias("ended_at"),
        F.col("events").cast("long").alias("events"),
        F.col("plays").cast("long").alias("plays"),
        F.col("session_numbers").cast("long").alias("session_numbers"),
    )


def identity_groups(logs: DataFrame) -> DataFrame:
    """Users linked, transitively, by shared session numbers: group id and size per user."""
    members = logs.withColumn("user_id", analytic_user_id()).filter(
        F.col("user_id").isNotNull() & F.col("sessionId").isNotNull()
    ).select("sessionId", "user_id").distinct()
    nodes = members.select(F.col("user_id").alias("node")).distinct()
    edges = star_edges(members, "sessionId", "user_id")
    comps = connected_components(nodes, edges)
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return comps.join(sizes, "component").select(
        F.col("node").alias("user_id"), F.col("component").alias("group_id"), "group_size"
    )


def session_length_quantiles(logs: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per level of a session's first play: session count and p50/p90/p99 of plays per session.

    ``percentile_approx`` returns real session values with a rank error of at
    most count/accuracy.
    """
    plays = logs.filter(is_play() & F.col("sessionId").isNotNull() & F.col("userId").isNotNull() & (F.col("userId") != ""))
    per_session = plays.groupBy("userId", "sessionId").agg(
        F.count(F.lit(1)).alias("value"), F.min(F.struct("ts", "level")).alias("_first")
    ).select("value", F.col("_first.level").alias("level"))
    q = F.percentile_approx("value", [0.5, 0.9, 0.99], accuracy)
    return per_session.groupBy("level").agg(F.count(F.lit(1)).alias("sessions"), q.alias("_q")).select(
        "level", "sessions",
        F.col("_q")[0].cast("long").alias("p50"),
        F.col("_q")[1].cast("long").alias("p90"),
        F.col("_q")[2].cast("long").alias("p99"),
    )
