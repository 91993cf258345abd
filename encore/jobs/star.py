"""Star-schema builders of the three profiles, and the catalogue matches they use."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.jobs._sql import CLEAN_SONGS, SONGS_WITHIN_WIDTH, STAGED_EVENTS, START_TIME
from encore.operators.joins import match_catalogue
from encore.plans import hourly, lake, warehouse
from encore.plans.staging import is_play
from encore.sources.tables import read_logs, read_songs

MATCH_COLUMNS = ["ts", "userId", "sessionId", "song", "artist", "length", "song_id", "artist_id"]


# ---------------------------------------------------------------- matches

def match_by_title(spark: SparkSession, folder: str) -> DataFrame:
    """Inner title match of every event; a shared title yields one row per song."""
    return match_catalogue(read_logs(spark, folder), read_songs(spark, folder), "title", "inner").select(*MATCH_COLUMNS)


def match_exact(spark: SparkSession, folder: str) -> DataFrame:
    """Left match of plays on title, artist and exact length."""
    plays = read_logs(spark, folder).filter(is_play())
    return match_catalogue(plays, read_songs(spark, folder), "exact", "left").select(*MATCH_COLUMNS)


def match_rounded(spark: SparkSession, folder: str) -> DataFrame:
    """Left match of plays on title, artist and length rounded to whole seconds."""
    plays = read_logs(spark, folder).filter(is_play())
    return match_catalogue(plays, read_songs(spark, folder), "rounded", "left").select(*MATCH_COLUMNS)


MATCH_BY_TITLE_SQL = """
SELECT e.ts, e.userId, e.sessionId, e.song, e.artist, e.length, s.song_id, s.artist_id
FROM log_events e JOIN song_catalogue s ON e.song = s.title
"""

MATCH_EXACT_SQL = """
SELECT e.ts, e.userId, e.sessionId, e.song, e.artist, e.length, s.song_id, s.artist_id
FROM (SELECT * FROM log_events WHERE page = 'NextSong') e
LEFT JOIN song_catalogue s ON e.song = s.title AND e.artist = s.artist_name AND e.length = s.duration
"""

MATCH_ROUNDED_SQL = """
SELECT e.ts, e.userId, e.sessionId, e.song, e.artist, e.length, s.song_id, s.artist_id
FROM (SELECT * FROM log_events WHERE page = 'NextSong') e
LEFT JOIN song_catalogue s ON e.song = s.title AND e.artist = s.artist_name AND round(e.length) = round(s.duration)
"""


# ---------------------------------------------------------------- hourly profile

def fact_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly plays fact: every play, whole-second matches, MD5 play key."""
    return hourly.fact_hourly(read_logs(spark, folder), read_songs(spark, folder))


def users_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly-profile users: distinct rows from plays with an integer user id."""
    return hourly.users_hourly(read_logs(spark, folder))


def songs_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly-profile songs: distinct rows with durations as whole seconds."""
    return hourly.songs_hourly(read_songs(spark, folder))


def artists_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly-profile artists: distinct rows with whole-degree coordinates, blanks kept."""
    return hourly.artists_hourly(read_songs(spark, folder))


def time_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly-profile time: one calendar row per fact row, month and weekday as text."""
    return hourly.time_hourly(fact_hourly(spark, folder))


FACT_HOURLY_SQL = f"""
WITH plays AS (
  SELECT *, {START_TIME} AS start_time FROM ({STAGED_EVENTS}) WHERE page = 'NextSong'
), songs AS ({SONGS_WITHIN_WIDTH})
SELECT md5(CAST(p.sessionId AS VARCHAR) || strftime(p.start_time, '%Y-%m-%d %H:%M:%S')) AS songplay_id,
       p.start_time, p.userId AS user_id, p.level, s.song_id, s.artist_id, p.sessionId AS session_id,
       p.location, p.userAgent AS user_agent
FROM plays p LEFT JOIN songs s
  ON p.song = s.title AND p.artist = s.artist_name AND round(p.length) = round(s.duration)
"""

USERS_HOURLY_SQL = f"""
SELECT DISTINCT userId AS user_id, firstName AS first_name, lastName AS last_name, gender, level
FROM ({STAGED_EVENTS}) WHERE page = 'NextSong'
"""

SONGS_HOURLY_SQL = f"""
SELECT DISTINCT song_id, title, artist_id, year, CAST(round(duration) AS DECIMAL(18,0)) AS duration
FROM ({SONGS_WITHIN_WIDTH})
"""

ARTISTS_HOURLY_SQL = f"""
SELECT DISTINCT artist_id, artist_name AS name, artist_location AS location,
       CAST(round(artist_latitude) AS DECIMAL(18,0)) AS latitude,
       CAST(round(artist_longitude) AS DECIMAL(18,0)) AS longitude
FROM ({SONGS_WITHIN_WIDTH})
"""

TIME_HOURLY_SQL = f"""
SELECT start_time, CAST(hour(start_time) AS INTEGER) AS hour, CAST(day(start_time) AS INTEGER) AS day,
       CAST(weekofyear(start_time) AS INTEGER) AS week, CAST(month(start_time) AS VARCHAR) AS month,
       CAST(year(start_time) AS INTEGER) AS year, CAST(dayofweek(start_time) AS VARCHAR) AS weekday
FROM ({FACT_HOURLY_SQL})
"""


# ---------------------------------------------------------------- lake profile

def fact_lake(spark: SparkSession, folder: str) -> DataFrame:
    """Lake plays fact: exact matches, text start times, unique ids with gaps."""
    return lake.fact_lake(read_logs(spark, folder), read_songs(spark, folder))


def users_lake(spark: SparkSession, folder: str) -> DataFrame:
    """Lake users: distinct rows from plays, the user id kept as text."""
    return lake.users_lake(read_logs(spark, folder))


def songs_lake(spark: SparkSession, folder: str) -> DataFrame:
    """Lake songs: one row per song id, taken whole from one catalogue record."""
    return lake.songs_lake(read_songs(spark, folder))


def artists_lake(spark: SparkSession, folder: str) -> DataFrame:
    """Lake artists: one row per artist id, taken whole from one catalogue record."""
    return lake.artists_lake(read_songs(spark, folder))


def time_lake(spark: SparkSession, folder: str) -> DataFrame:
    """Lake time: one calendar row per play, in ascending start time, Sunday as 1."""
    return lake.time_lake(read_logs(spark, folder))


def earliest_times_top5(spark: SparkSession, folder: str) -> DataFrame:
    """The five earliest rows of the lake time table: a top-k over play times."""
    return lake.time_lake(read_logs(spark, folder), ordered=False).orderBy("start_time").limit(5)


USERS_LAKE_SQL = """
SELECT DISTINCT userId AS user_id, firstName AS first_name, lastName AS last_name, gender, level
FROM log_events WHERE page = 'NextSong'
"""

TIME_LAKE_SQL = f"""
SELECT strftime(t, '%Y-%m-%d %H:%M:%S') AS start_time, CAST(hour(t) AS INTEGER) AS hour,
       CAST(day(t) AS INTEGER) AS day, CAST(weekofyear(t) AS INTEGER) AS week,
       CAST(month(t) AS INTEGER) AS month, CAST(year(t) AS INTEGER) AS year,
       CAST(dayofweek(t) + 1 AS INTEGER) AS weekday
FROM (SELECT {START_TIME} AS t FROM log_events WHERE page = 'NextSong')
"""

EARLIEST_TIMES_TOP5_SQL = f"SELECT * FROM ({TIME_LAKE_SQL}) ORDER BY start_time LIMIT 5"


# ---------------------------------------------------------------- warehouse profile

def fact_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Warehouse plays fact: title matches over all events, de-duplicated, identity key."""
    return warehouse.fact_warehouse(read_logs(spark, folder), read_songs(spark, folder))


def users_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Warehouse users: distinct rows from every event that carries a user."""
    return warehouse.users_warehouse(read_logs(spark, folder))


def songs_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Warehouse songs: distinct rows of the cleaned catalogue, year 0 kept."""
    return warehouse.songs_warehouse(read_songs(spark, folder))


def artists_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Warehouse artists: distinct rows after blank cleaning; fails on a NULL name."""
    return warehouse.artists_warehouse(read_songs(spark, folder))


def time_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Warehouse time: one calendar row per distinct start time of the fact, Sunday as 0."""
    return warehouse.time_warehouse(warehouse.fact_candidates(read_logs(spark, folder), read_songs(spark, folder)))


FACT_WAREHOUSE_CANDIDATES_SQL = f"""
SELECT DISTINCT {START_TIME} AS start_time, e.userId AS user_id, e.level, s.song_id, s.artist_id,
       e.sessionId AS session_id, e.location, e.userAgent AS user_agent
FROM ({STAGED_EVENTS}) e JOIN ({CLEAN_SONGS}) s ON e.song = s.title
"""

USERS_WAREHOUSE_SQL = f"""
SELECT DISTINCT userId AS user_id, firstName AS first_name, lastName AS last_name, gender, level
FROM ({STAGED_EVENTS}) WHERE userId IS NOT NULL
"""

SONGS_WAREHOUSE_SQL = f"SELECT DISTINCT song_id, title, artist_id, year, duration FROM ({CLEAN_SONGS})"

ARTISTS_WAREHOUSE_SQL = f"""
SELECT DISTINCT artist_id, artist_name AS name, artist_location AS location,
       artist_latitude AS latitude, artist_longitude AS longitude
FROM ({CLEAN_SONGS})
"""

TIME_WAREHOUSE_SQL = f"""
SELECT start_time, CAST(hour(start_time) AS INTEGER) AS hour, CAST(day(start_time) AS INTEGER) AS day,
       CAST(weekofyear(start_time) AS INTEGER) AS week, CAST(month(start_time) AS INTEGER) AS month,
       CAST(year(start_time) AS INTEGER) AS year, CAST(dayofweek(start_time) AS INTEGER) AS weekday
FROM (SELECT DISTINCT start_time FROM ({FACT_WAREHOUSE_CANDIDATES_SQL}))
"""
