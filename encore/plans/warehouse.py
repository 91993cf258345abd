"""Warehouse profile: star builders.

Every event (any page) with a title match enters the fact, which is
de-duplicated and numbered with a dense identity key; users come from every
event with a user; catalogue text is cleaned on staging; the time table holds
one row per distinct start time of the stored fact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.functions.clock import calendar_columns, start_time, weekday_zero
from encore.operators.joins import match_catalogue
from encore.operators.keys import with_identity
from encore.operators.quality import require_not_null
from encore.plans.staging import clean_songs, stage_events
from encore.session import ensure_checkpoint_dir

CANDIDATE_COLUMNS = ["start_time", "user_id", "level", "song_id", "artist_id", "session_id", "location", "user_agent"]
FACT_REQUIRED = ["user_id", "song_id", "artist_id"]


def fact_candidates_from_staged(events: DataFrame, cleaned_songs: DataFrame) -> DataFrame:
    """Distinct title-matched candidate rows, without the key, from staged events and songs."""
    events = events.withColumn("start_time", start_time("ts"))
    matched = match_catalogue(events, cleaned_songs, "title", "inner")
    return matched.select(
        "start_time",
        F.col("userId").alias("user_id"),
        "level",
        "song_id",
        "artist_id",
        F.col("sessionId").alias("session_id"),
        "location",
        F.col("userAgent").alias("user_agent"),
    ).distinct()


def fact_candidates(logs: DataFrame, songs: DataFrame) -> DataFrame:
    """Distinct title-matched candidate rows, without the key."""
    return fact_candidates_from_staged(stage_events(logs), clean_songs(songs))


def fact_warehouse(logs: DataFrame, songs: DataFrame) -> DataFrame:
    """Title-matched, de-duplicated fact with a dense identity key from 0.

    Fails when a row would put NULL into user_id, song_id or artist_id.
    """
    ensure_checkpoint_dir(logs.sparkSession)
    # Computed once: the NOT NULL check and the numbering both read the checkpoint.
    candidates = fact_candidates(logs, songs).checkpoint(eager=True)
    require_not_null(candidates, FACT_REQUIRED, "songplay")
    keyed = with_identity(candidates, "songplay_id", start=0, checkpointed=True)
    return keyed.select("songplay_id", *CANDIDATE_COLUMNS)


def users_from_staged(events: DataFrame) -> DataFrame:
    """Distinct user rows from every staged event that carries a user."""
    return events.filter(F.col("userId").isNotNull()).select(
        F.col("userId").alias("user_id"),
        F.col("firstName").alias("first_name"),
        F.col("lastName").alias("last_name"),
        "gender",
        "level",
    ).distinct()


def users_warehouse(logs: DataFrame) -> DataFrame:
    """Distinct user rows from every event that carries a user."""
    return users_from_staged(stage_events(logs))


def songs_from_staged(cleaned_songs: DataFrame) -> DataFrame:
    return cleaned_songs.select(
        "song_id", "title", "artist_id", F.col("year").cast("int").alias("year"), "duration"
    ).distinct()


def songs_warehouse(songs: DataFrame) -> DataFrame:
    """Distinct song rows from the cleaned catalogue; unknown year 0 kept."""
    return songs_from_staged(clean_songs(songs))


def artists_from_staged(cleaned_songs: DataFrame) -> DataFrame:
    return cleaned_songs.select(
        "artist_id",
        F.col("artist_name").alias("name"),
        F.col("artist_location").alias("location"),
        F.col("artist_latitude").alias("latitude"),
        F.col("artist_longitude").alias("longitude"),
    ).distinct()


def artists_warehouse(songs: DataFrame, check: bool = True) -> DataFrame:
    """Distinct artist rows after blank cleaning; fails on a NULL name."""
    out = artists_from_staged(clean_songs(songs))
    if check:
        require_not_null(out, ["artist_id", "name"], "artist")
    return out


def time_warehouse(fact: DataFrame) -> DataFrame:
    """One calendar row per distinct start time of the fact."""
    cal = calendar_columns("start_time")
    return fact.select("start_time").distinct().select(
        "start_time",
        cal["hour"].alias("hour"),
        cal["day"].alias("day"),
        cal["week"].alias("week"),
        cal["month"].alias("month"),
        cal["year"].alias("year"),
        weekday_zero("start_time").alias("weekday"),
    )
