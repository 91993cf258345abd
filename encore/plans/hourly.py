"""Hourly profile: star builders.

Staging is typed and rejects are left out; plays match the catalogue on title,
artist and whole-second length; the play key is the MD5 of session number and
start second; durations and coordinates are stored as whole numbers; the time
table has one row per stored fact row, month and weekday as text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.functions.clock import calendar_columns, start_time, weekday_zero
from encore.functions.ids import play_key
from encore.functions.numeric import round_whole
from encore.operators.joins import match_catalogue
from encore.plans.staging import is_play, songs_within_width, stage_events

FACT_COLUMNS = [
    "songplay_id", "start_time", "user_id", "level", "song_id", "artist_id",
    "session_id", "location", "user_agent",
]
REQUIRED_FACT_COLUMNS = ["songplay_id", "start_time", "user_id"]


def staged_plays(logs: DataFrame) -> DataFrame:
    """Typed plays with their whole-second start time."""
    return stage_events(logs).filter(is_play()).withColumn("start_time", start_time("ts"))


def fact_from_staged(plays: DataFrame, songs: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Build fact rows from staged plays (with ``start_time``) and the raw catalogue."""
    matched = match_catalogue(plays, songs_within_width(songs), "rounded", "left")
    return matched.select(
        play_key("sessionId", "start_time").alias("songplay_id"),
        "start_time",
        F.col("userId").alias("user_id"),
        "level",
        "song_id",
        "artist_id",
        F.col("sessionId").alias("session_id"),
        "location",
        F.col("userAgent").alias("user_agent"),
        *(extra or []),
    )


def fact_hourly(logs: DataFrame, songs: DataFrame) -> DataFrame:
    """Every play, with ids where the whole-second match holds, keyed by MD5."""
    return fact_from_staged(staged_plays(logs), songs)


def users_hourly(logs: DataFrame) -> DataFrame:
    """Distinct user rows from plays with an integer user id."""
    return users_hourly_from_staged(stage_events(logs))


def users_hourly_from_staged(events: DataFrame) -> DataFrame:
    """Distinct user rows from staged plays."""
    plays = events.filter(is_play())
    return plays.select(
        F.col("userId").alias("user_id"),
        F.col("firstName").alias("first_name"),
        F.col("lastName").alias("last_name"),
        "gender",
        "level",
    ).distinct()


def songs_hourly(songs: DataFrame) -> DataFrame:
    """Distinct song rows, durations stored as whole seconds."""
    return songs_within_width(songs).select(
        "song_id", "title", "artist_id", F.col("year").cast("int").alias("year"), round_whole("duration").alias("duration")
    ).distinct()


def artists_hourly(songs: DataFrame) -> DataFrame:
    """Distinct artist rows, coordinates stored as whole degrees, blanks kept."""
    return songs_within_width(songs).select(
        "artist_id",
        F.col("artist_name").alias("name"),
        F.col("artist_location").alias("location"),
        round_whole("artist_latitude").alias("latitude"),
        round_whole("artist_longitude").alias("longitude"),
    ).distinct()


def time_hourly(fact: DataFrame) -> DataFrame:
    """One calendar row per fact row; month and weekday as text."""
    cal = calendar_columns("start_time")
    return fact.select(
        "start_time",
        cal["hour"].alias("hour"),
        cal["day"].alias("day"),
        cal["week"].alias("week"),
        cal["month"].cast("string").alias("month"),
        cal["year"].alias("year"),
        weekday_zero("start_time").cast("string").alias("weekday"),
    )
