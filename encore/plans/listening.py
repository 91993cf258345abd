"""Listening analytics over the activity log and the catalogue.

Plays are pre-aggregated to the few values a report needs before any join or
shuffle, so a hit song or a very active user reaches the final stage as
partial counts, never as raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.functions.clock import calendar_columns, event_date, millis_time, start_time, weekday_zero
from encore.functions.numeric import round_whole
from encore.operators.ranking import top_k_with_ties
from encore.plans.staging import analytic_user_id, is_play


def plays_with_user(logs: DataFrame) -> DataFrame:
    """Plays with the analytic user id (NULL when the id is not an all-digit integer)."""
    return logs.filter(is_play()).withColumn("user_id", analytic_user_id())


def _rounded_catalogue_keys(songs: DataFrame, *ids: str) -> DataFrame:
    """Distinct (ids, title, artist, whole duration): what a rounded match can reach."""
    return songs.select(
        *ids, F.col("title").alias("_title"), F.col("artist_name").alias("_artist"),
        round_whole("duration").alias("_whole"),
    ).distinct()


def _play_groups(logs: DataFrame) -> DataFrame:
    """Plays counted per (song, artist, whole length, user)."""
    return plays_with_user(logs).groupBy(
        "song", "artist", round_whole("length").alias("whole"), "user_id"
    ).agg(F.count(F.lit(1)).alias("n"))


def _join_rounded(groups: DataFrame, keys: DataFrame) -> DataFrame:
    cond = (
        (groups["song"] == keys["_title"]) & (groups["artist"] == keys["_artist"]) & (groups["whole"] == keys["_whole"])
    )
    return groups.join(keys, cond)


def top_songs(logs: DataFrame, songs: DataFrame, k: int = 10) -> DataFrame:
    """Songs ranked by rounded-match plays, top k with ties; listeners are distinct users."""
    per_song = _join_rounded(_play_groups(logs), _rounded_catalogue_keys(songs, "song_id")).groupBy("song_id").agg(
        F.sum("n").alias("plays"), F.countDistinct("user_id").alias("listeners")
    )
    return top_k_with_ties(per_song, "plays", k).select("song_id", "plays", "listeners", "rank")


def top_artists(logs: DataFrame, songs: DataFrame, k: int = 10) -> DataFrame:
    """Artists ranked by rounded-match plays of their songs, top k with ties.

    One join of the pre-aggregated plays with the catalogue keys feeds every
    measure. On the (small) catalogue side, one record per (artist, title,
    name, whole duration) is flagged as the one that carries the play
    count, so a play group counts once per artist however many of the
    artist's records it matches, while all matched records count as songs.
    """
    keys = _rounded_catalogue_keys(songs, "artist_id", "song_id")
    carriers = keys.groupBy("artist_id", "_title", "_artist", "_whole").agg(F.min("song_id").alias("_carrier"))
    keys = keys.join(carriers, ["artist_id", "_title", "_artist", "_whole"]).withColumn(
        "_carries", F.col("song_id") == F.col("_carrier")
    )
    matched = _join_rounded(_play_groups(logs), keys)
    per_artist = matched.groupBy("artist_id").agg(
        F.sum(F.when(F.col("_carries"), F.col("n"))).alias("plays"),
        F.countDistinct("user_id").alias("listeners"),
        F.countDistinct("song_id").alias("songs"),
    )
    return top_k_with_ties(per_artist, "plays", k).select("artist_id", "plays", "songs", "listeners", "rank")


def plays_by_hour_weekday(logs: DataFrame) -> DataFrame:
    """Plays and listeners per (weekday, hour) of the UTC start time."""
    t = start_time("ts")
    return plays_with_user(logs).groupBy(
        weekday_zero(t).alias("weekday"), F.hour(t).alias("hour")
    ).agg(F.count(F.lit(1)).alias("plays"), F.countDistinct("user_id").alias("listeners"))


def daily_active_users(logs: DataFrame) -> DataFrame:
    """Per UTC date: active, listening and paying users, and all events."""
    uid = analytic_user_id()
    return logs.groupBy(event_date("ts").alias("event_date")).agg(
        F.countDistinct(uid).alias("active_users"),
        F.countDistinct(F.when(is_play(), uid)).alias("listening_users"),
        F.countDistinct(F.when(F.col("level") == "paid", uid)).alias("paid_users"),
        F.count(F.lit(1)).alias("events"),
    )


def level_mix_by_day(logs: DataFrame) -> DataFrame:
    """Per UTC date: free, paid and other plays, and the paid share of free plus paid."""
    daily = logs.filter(is_play()).groupBy(event_date("ts").alias("event_date")).agg(
        F.count_if(F.col("level") == "free").alias("free_plays"),
        F.count_if(F.col("level") == "paid").alias("paid_plays"),
        F.count_if(F.coalesce(~F.col("level").isin("free", "paid"), F.lit(True))).alias("other_plays"),
    )
    both = F.col("free_plays") + F.col("paid_plays")
    return daily.withColumn(
        "paid_share", F.when(both > 0, F.col("paid_plays").cast("double") / both.cast("double"))
    )


def catalogue_match_rate(logs: DataFrame, songs: DataFrame) -> DataFrame:
    """Per UTC date: plays and how many each matching rule links to the catalogue.

    Plays are counted once per (date, song, artist, length) in a single pass
    over the log; each rule is then a left join with the rule's distinct
    catalogue keys, so a play counts at most once per rule however many
    records match it.
    """
    per_sig = logs.filter(is_play()).groupBy(
        event_date("ts").alias("event_date"), "song", "artist", "length"
    ).agg(F.count(F.lit(1)).alias("n")).withColumn("_whole", round_whole("length"))
    title_keys = songs.select(F.col("title").alias("song")).distinct().withColumn("title_matched", F.lit(True))
    exact_keys = songs.select(
        F.col("title").alias("song"), F.col("artist_name").alias("artist"), F.col("duration").alias("length")
    ).distinct().withColumn("exact_matched", F.lit(True))
    rounded_keys = songs.select(
        F.col("title").alias("song"), F.col("artist_name").alias("artist"), round_whole("duration").alias("_whole")
    ).distinct().withColumn("rounded_matched", F.lit(True))
    flagged = (
        per_sig.join(title_keys, "song", "left")
        .join(exact_keys, ["song", "artist", "length"], "left")
        .join(rounded_keys, ["song", "artist", "_whole"], "left")
    )
    return flagged.groupBy("event_date").agg(
        F.sum("n").alias("plays"),
        *[
            F.coalesce(F.sum(F.when(F.col(f"{r}_matched"), F.col("n"))), F.lit(0)).cast("long").alias(f"{r}_matched")
            for r in ("title", "exact", "rounded")
        ],
    )


def plays_rollup(logs: DataFrame) -> DataFrame:
    """Plays and listeners by (year, month, level) with month, year and grand subtotals."""
    t = start_time("ts")
    cal = calendar_columns(t)
    plays = plays_with_user(logs).select(cal["year"].alias("year"), cal["month"].alias("month"), "level", "user_id")
    rolled = plays.rollup("year", "month", "level").agg(
        F.count(F.lit(1)).alias("plays"),
        F.countDistinct("user_id").alias("listeners"),
        (F.grouping("level") + F.grouping("month") + F.grouping("year")).cast("int").alias("grouping_level"),
    )
    return rolled.select("year", "month", "level", "grouping_level", "plays", "listeners")


def approx_daily_listeners(logs: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per UTC date, an estimate of distinct listeners (HyperLogLog++, relative s.d. ``rsd``)."""
    return plays_with_user(logs).groupBy(event_date("ts").alias("event_date")).agg(
        F.approx_count_distinct("user_id", rsd).alias("listeners")
    )


def song_play_span(logs: DataFrame, songs: DataFrame) -> DataFrame:
    """Per catalogue song with plays (whole-second match): first and latest play and days played.

    Plays are first reduced to one row per (song, artist, whole length, UTC
    date) with that date's first and last time, so the catalogue join sees
    a few rows per song and day instead of every play.
    """
    daily = logs.filter(is_play()).groupBy(
        "song", "artist", round_whole("length").alias("whole"), event_date("ts").alias("_day")
    ).agg(F.min("ts").alias("_first"), F.max("ts").alias("_last"))
    matched = _join_rounded(daily, _rounded_catalogue_keys(songs, "song_id"))
    return matched.groupBy("song_id").agg(
        F.min("_first").alias("_first"), F.max("_last").alias("_last"), F.countDistinct("_day").alias("days_played")
    ).select(
        "song_id",
        millis_time("_first").alias("first_played_at"),
        millis_time("_last").alias("last_played_at"),
        "days_played",
    )


# Client platform from the first parenthesised part of the user agent, checked in this order.
PLATFORM_RULES = [("iOS", r"^\((iPhone|iPad|iPod)"), ("Windows", r"^\(Windows"), ("Mac", r"^\(Macintosh"),
                  ("Linux", r"^\(X11"), ("Android", r"^\(Linux; Android")]


def client_platform(user_agent: str = "userAgent") -> F.Column:
    """The client platform named by a user agent; 'Other' when no rule applies, 'Unknown' when missing."""
    part = F.regexp_extract(F.col(user_agent), r"(\([^)]*\))", 1)
    out = F.when(F.col(user_agent).isNull(), F.lit("Unknown"))
    for name, pattern in PLATFORM_RULES:
        out = out.when(part.rlike(pattern), F.lit(name))
    return out.otherwise(F.lit("Other"))


def device_mix_by_level(logs: DataFrame) -> DataFrame:
    """Plays and distinct listeners per client platform and level."""
    return plays_with_user(logs).groupBy(client_platform().alias("platform"), "level").agg(
        F.count(F.lit(1)).alias("plays"), F.countDistinct("user_id").alias("listeners")
    )
