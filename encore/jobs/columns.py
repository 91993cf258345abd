"""Column-level jobs: time conversions, keys, text cleaning and whole-number storage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.functions.clock import (
    calendar_columns, date_text, event_date, start_text, start_time, weekday_one, weekday_zero,
)
from encore.functions.ids import play_key, play_key_text
from encore.functions.numeric import round_whole
from encore.functions.text import blank_as_null, empty_as_null, truncate_utf8
from encore.jobs._sql import START_TIME
from encore.operators.keys import unique_ids, with_identity
from encore.plans.staging import is_play
from encore.sources.tables import SONG_TEXT_COLUMNS, read_logs, read_songs


def epoch_to_timestamp(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct event time as a whole-second zone-less timestamp."""
    return read_logs(spark, folder).select("ts").distinct().select("ts", start_time("ts").alias("start_time"))


def epoch_to_text(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct event time as 'YYYY-MM-DD HH:MM:SS' text in UTC."""
    return read_logs(spark, folder).select("ts").distinct().select("ts", start_text("ts").alias("start_text"))


def epoch_to_date(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct event time as 'YYYY-MM-DD' UTC date text."""
    return read_logs(spark, folder).select("ts").distinct().select("ts", date_text("ts").alias("date_text"))


def calendar_parts(spark: SparkSession, folder: str) -> DataFrame:
    """Hour, day, ISO week, month and calendar year of each distinct event second."""
    seconds = read_logs(spark, folder).select(start_time("ts").alias("start_time")).distinct()
    cal = calendar_columns("start_time")
    return seconds.select("start_time", *[cal[k].alias(k) for k in ("hour", "day", "week", "month", "year")])


def weekday_numbering(spark: SparkSession, folder: str) -> DataFrame:
    """Each event date's weekday with Sunday as 0 and with Sunday as 1."""
    dates = read_logs(spark, folder).select(event_date("ts").alias("event_date")).distinct()
    return dates.select("event_date", weekday_zero("event_date").alias("weekday_zero"), weekday_one("event_date").alias("weekday_one"))


def play_hash_key(spark: SparkSession, folder: str) -> DataFrame:
    """The MD5 play key of each distinct (session, start second) of plays."""
    plays = read_logs(spark, folder).filter(is_play())
    pairs = plays.select(F.col("sessionId").alias("session_id"), start_time("ts").alias("start_time")).distinct()
    return pairs.select(
        "session_id",
        "start_time",
        play_key_text("session_id", "start_time").alias("key_text"),
        play_key("session_id", "start_time").alias("songplay_id"),
    )


def _map_song_text(songs: DataFrame, fn) -> DataFrame:
    return songs.select(*[fn(c).alias(c) if c in SONG_TEXT_COLUMNS else F.col(c) for c in songs.columns])


def empty_text_as_null(spark: SparkSession, folder: str) -> DataFrame:
    """Empty catalogue text becomes NULL; everything else is kept."""
    return _map_song_text(read_songs(spark, folder), empty_as_null)


def blank_text_as_null(spark: SparkSession, folder: str) -> DataFrame:
    """Whitespace-only catalogue text becomes NULL; other text is kept untrimmed."""
    return _map_song_text(read_songs(spark, folder), blank_as_null)


def truncate_text_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Catalogue text cut to whole characters within 256 UTF-8 bytes."""
    return _map_song_text(read_songs(spark, folder), truncate_utf8)


def round_whole_values(spark: SparkSession, folder: str) -> DataFrame:
    """Durations and coordinates beside their whole-number storage values."""
    songs = read_songs(spark, folder)
    return songs.select(
        "song_id", "duration", "artist_latitude", "artist_longitude",
        round_whole("duration").alias("duration_whole"),
        round_whole("artist_latitude").alias("latitude_whole"),
        round_whole("artist_longitude").alias("longitude_whole"),
    )


def unique_row_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Every event row with a distinct 64-bit id; copies of a row get different ids."""
    logs = read_logs(spark, folder).select("userId", "sessionId", "ts", "page", "song", "log_file")
    return unique_ids(logs, "row_id").select("row_id", "userId", "sessionId", "ts", "page", "song", "log_file")


def identity_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Dense identity numbering over two appends: November rows, then December rows.

    The first append numbers its n rows 0..n-1; the second continues at n,
    after the stored maximum.
    """
    logs = read_logs(spark, folder)
    keyed = logs.select(
        F.col("userId").alias("user_id"), F.col("sessionId").alias("session_id"), "ts",
        F.date_format(event_date("ts"), "yyyy-MM").alias("_month"),
    )
    november = keyed.filter(F.col("_month") == "2018-11").drop("_month").distinct()
    december = keyed.filter(F.col("_month") == "2018-12").drop("_month").distinct()
    first = with_identity(november, "row_key", start=0)
    stored_max = first.agg(F.max("row_key")).first()[0]
    second = with_identity(december, "row_key", start=(stored_max + 1) if stored_max is not None else 0)
    return first.unionByName(second).select("user_id", "session_id", "ts", "row_key")


EPOCH_TO_TIMESTAMP_SQL = f"SELECT DISTINCT ts, {START_TIME} AS start_time FROM log_events"
EPOCH_TO_TEXT_SQL = f"SELECT DISTINCT ts, strftime({START_TIME}, '%Y-%m-%d %H:%M:%S') AS start_text FROM log_events"
EPOCH_TO_DATE_SQL = f"SELECT DISTINCT ts, strftime({START_TIME}, '%Y-%m-%d') AS date_text FROM log_events"

CALENDAR_PARTS_SQL = f"""
SELECT start_time, CAST(hour(start_time) AS INTEGER) AS hour, CAST(day(start_time) AS INTEGER) AS day,
       CAST(weekofyear(start_time) AS INTEGER) AS week, CAST(month(start_time) AS INTEGER) AS month,
       CAST(year(start_time) AS INTEGER) AS year
FROM (SELECT DISTINCT {START_TIME} AS start_time FROM log_events)
"""

WEEKDAY_NUMBERING_SQL = f"""
SELECT event_date, CAST(dayofweek(event_date) AS INTEGER) AS weekday_zero,
       CAST(dayofweek(event_date) + 1 AS INTEGER) AS weekday_one
FROM (SELECT DISTINCT CAST({START_TIME} AS DATE) AS event_date FROM log_events)
"""

PLAY_HASH_KEY_SQL = f"""
SELECT session_id, start_time, key_text, md5(key_text) AS songplay_id FROM (
  SELECT session_id, start_time, CAST(session_id AS VARCHAR) || strftime(start_time, '%Y-%m-%d %H:%M:%S') AS key_text
  FROM (SELECT DISTINCT sessionId AS session_id, {START_TIME} AS start_time FROM log_events WHERE page = 'NextSong'))
"""

_SONG_REST = "artist_latitude, artist_longitude, year, duration, num_songs"

EMPTY_TEXT_AS_NULL_SQL = "SELECT " + ", ".join(
    f"CASE WHEN {c} = '' THEN NULL ELSE {c} END AS {c}" for c in SONG_TEXT_COLUMNS
) + f", {_SONG_REST} FROM song_catalogue"

BLANK_TEXT_AS_NULL_SQL = "SELECT " + ", ".join(
    f"CASE WHEN regexp_full_match({c}, '[ \\t\\n\\x0B\\f\\r]+') THEN NULL ELSE {c} END AS {c}" for c in SONG_TEXT_COLUMNS
) + f", {_SONG_REST} FROM song_catalogue"

TRUNCATE_TEXT_BYTES_SQL = "SELECT " + ", ".join(
    f"CASE WHEN strlen({c}) > 256 THEN (SELECT max_by(left({c}, n), n) FROM range(64, 257) t(n) "
    f"WHERE strlen(left({c}, n)) <= 256) ELSE {c} END AS {c}" for c in SONG_TEXT_COLUMNS
) + f", {_SONG_REST} FROM song_catalogue"

ROUND_WHOLE_SQL = """
SELECT song_id, duration, artist_latitude, artist_longitude,
       CAST(round(duration) AS DECIMAL(18,0)) AS duration_whole,
       CAST(round(artist_latitude) AS DECIMAL(18,0)) AS latitude_whole,
       CAST(round(artist_longitude) AS DECIMAL(18,0)) AS longitude_whole
FROM song_catalogue
"""

# Rows of the two appends of the identity-key job, without the key.
IDENTITY_KEYS_ROWS_SQL = f"""
SELECT DISTINCT userId AS user_id, sessionId AS session_id, ts, strftime({START_TIME}, '%Y-%m') AS month
FROM log_events WHERE strftime({START_TIME}, '%Y-%m') IN ('2018-11', '2018-12')
"""
