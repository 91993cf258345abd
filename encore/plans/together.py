"""Plays that happen together: songs running at the same moment, songs heard in the same sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from encore.functions.clock import event_date, millis_time
from encore.functions.numeric import round_whole
from encore.operators.dedup import distinct_parts
from encore.operators.keys import with_identity
from encore.operators.sequences import HOUR_MS
from encore.operators.tables import stored_aside
from encore.plans.audience import DAY_MS, with_user
from encore.plans.staging import is_play

_PAIRS_OF_TASK = 4_000_000  # song pairs that one task counts, few enough to stay in memory


def peak_concurrent_plays(logs: DataFrame) -> DataFrame:
    """Per UTC date with plays: its plays, the most running at one moment, and the first such moment.

    Starts and ends are summed per millisecond, then added up within each hour;
    what runs when an hour begins comes from one row per hour. No task orders
    more than an hour's moments.
    """
    whole = round_whole("length").cast("long")
    plays = distinct_parts(logs.filter(is_play() & (whole > 0)), ["ts", "length"]).select("ts", (F.col("ts") + whole * 1000).alias("_end"))
    midnight = F.col("ts") - F.pmod("ts", F.lit(DAY_MS))
    # A change of zero at midnight makes what is carried over a moment of the new date.
    changes = plays.select(F.inline(F.array(*[
        F.struct(at.alias("at"), F.lit(change).alias("change"))
        for at, change in ((F.col("ts"), 1), (F.col("_end"), -1), (midnight, 0))
    ]))).groupBy("at").agg(F.sum("change").alias("change"))
    changes = changes.withColumn("_hour", F.floor(F.col("at") / HOUR_MS))
    hours = changes.groupBy("_hour").agg(F.sum("change").alias("_net"))
    earlier_hours = Window.orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    carried = hours.select("_hour", F.coalesce(F.sum("_net").over(earlier_hours), F.lit(0)).alias("_carried"))
    so_far = Window.partitionBy("_hour").orderBy("at")
    running = changes.withColumn("_here", F.sum("change").over(so_far)).join(carried, "_hour").select(
        event_date("at").alias("play_date"), "at", (F.col("_here") + F.col("_carried")).alias("running")
    )
    peaks = running.groupBy("play_date").agg(F.max(F.struct("running", -F.col("at"))).alias("_top"))
    per_day = plays.groupBy(event_date("ts").alias("play_date")).agg(F.count(F.lit(1)).alias("plays"))
    return per_day.join(peaks, "play_date").select(
        "play_date", "plays", F.col("_top.running").alias("peak"), millis_time(-F.col("_top.col2")).alias("peak_at")
    )


def songs_played_together(logs: DataFrame, k: int = 10) -> DataFrame:
    """For each song the ``k`` songs that share most sessions with it, ties in code-point order.

    Songs are numbered in code-point order, so numbers stand for them until the
    end. Each song of a session receives the session's songs as one array; pairs
    are made and counted only where all of a song's sessions have come together.
    """
    plays = with_user(logs).filter(
        is_play() & F.col("song").isNotNull() & F.col("artist").isNotNull() & F.col("sessionId").isNotNull()
    ).select("user_id", "sessionId", "song", "artist")
    songs = with_identity(plays.select("song", "artist").distinct().orderBy("song", "artist"), "item")
    sessions = stored_aside(
        plays.join(songs, ["song", "artist"]).groupBy("user_id", "sessionId")
        .agg(F.collect_set(F.col("item").cast("int")).alias("items")).select("items")
    )
    size = F.size("items").cast("long")
    pairs = sessions.agg(F.sum(size * size)).first()[0] or 0
    heard = sessions.select(F.explode("items").alias("item"), "items").repartition(pairs // _PAIRS_OF_TASK + 1, "item")
    shared = heard.select("item", F.explode("items").alias("other")).groupBy("item", "other").agg(
        F.count(F.lit(1)).alias("shared_sessions")
    )
    # A song's pair with itself counts its sessions; it comes first, at position 0.
    order = Window.partitionBy("item").orderBy(F.col("item") != F.col("other"), F.desc("shared_sessions"), "other")
    top = shared.select(
        "*", F.row_number().over(order).alias("_row"),
        F.first("shared_sessions").over(order.rowsBetween(Window.unboundedPreceding, 0)).alias("_sessions"),
    ).filter(F.col("_row") <= k + 1).filter(F.col("item") != F.col("other"))
    others = songs.select(
        F.col("item").alias("other"), F.col("song").alias("other_song"), F.col("artist").alias("other_artist")
    )
    return top.join(others, "other").join(songs, "item").select(
        "song", "artist", "other_song", "other_artist", (F.col("_row") - 1).alias("position"), "shared_sessions",
        (F.col("shared_sessions") / F.col("_sessions")).alias("share"),
    )
