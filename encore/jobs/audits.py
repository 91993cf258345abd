"""De-duplication, counting, profiling and key audits over the inputs and the built star tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.functions.clock import date_text
from encore.jobs._sql import START_TIME
from encore.jobs.star import (
    ARTISTS_HOURLY_SQL, ARTISTS_WAREHOUSE_SQL, FACT_HOURLY_SQL, SONGS_HOURLY_SQL, SONGS_WAREHOUSE_SQL,
    TIME_HOURLY_SQL, USERS_HOURLY_SQL, USERS_WAREHOUSE_SQL,
)
from encore.operators import dedup, quality
from encore.operators.target import Target
from encore.plans import hourly, warehouse
from encore.plans.loads import SONGPLAYS
from encore.plans.staging import is_play
from encore.session import new_run_dir
from encore.sources.tables import LOG_EVENTS, SONG_CATALOGUE, read_logs, read_songs


def distinct_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Event rows equal in every column collapse to one, NULLs equal."""
    return dedup.distinct_rows(read_logs(spark, folder))


def dedup_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """One catalogue record per song id: the first by file name, title, duration, artist id."""
    return dedup.first_by_order(read_songs(spark, folder), ["song_id"], ["file_name", "title", "duration", "artist_id"])


def distinct_page_values(spark: SparkSession, folder: str) -> DataFrame:
    """The distinct page values of the log, exactly as stored."""
    return dedup.distinct_values(read_logs(spark, folder), "page")


def count_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts of the two raw inputs, repeats included."""
    return dedup.count_rows(read_logs(spark, folder), LOG_EVENTS).unionByName(
        dedup.count_rows(read_songs(spark, folder), SONG_CATALOGUE)
    )


def count_where(spark: SparkSession, folder: str) -> DataFrame:
    """Plays, plays without a session, rows without a user and late-delivered rows."""
    logs = read_logs(spark, folder)
    file_day = F.regexp_extract("log_file", r"(\d{4}-\d{2}-\d{2})-events", 1)
    return dedup.count_where(
        logs,
        {
            "plays": is_play(),
            "plays_null_session": is_play() & F.col("sessionId").isNull(),
            "no_user": F.col("userId").isNull() | (F.col("userId") == ""),
            "late_rows": F.nullif(file_day, F.lit("")) != date_text("ts"),
        },
    )


def table_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Column names, positions, types, row counts and NULL counts of the two raw inputs."""
    return quality.profile_columns(read_logs(spark, folder), LOG_EVENTS).unionByName(
        quality.profile_columns(read_songs(spark, folder), SONG_CATALOGUE)
    )


def _hourly_tables(spark: SparkSession, folder: str) -> dict[str, tuple[DataFrame, str]]:
    logs, songs = read_logs(spark, folder), read_songs(spark, folder)
    fact = hourly.fact_hourly(logs, songs)
    return {
        "songplays": (fact, "songplay_id"),
        "users": (hourly.users_hourly(logs), "user_id"),
        "songs": (hourly.songs_hourly(songs), "song_id"),
        "artists": (hourly.artists_hourly(songs), "artist_id"),
        "time": (hourly.time_hourly(fact), "start_time"),
    }


def null_key_checks(spark: SparkSession, folder: str) -> DataFrame:
    """The shipped checks: rows with a NULL key in each hourly-profile star table."""
    return quality.null_key_report(_hourly_tables(spark, folder))


def duplicate_key_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Declared primary-key values that occur more than once in the built star tables."""
    logs, songs = read_logs(spark, folder), read_songs(spark, folder)
    fact = hourly.fact_hourly(logs, songs)
    return quality.duplicate_keys({
        "users": (warehouse.users_warehouse(logs), "user_id"),
        "song": (warehouse.songs_warehouse(songs), "song_id"),
        "artist": (warehouse.artists_warehouse(songs, check=False), "artist_id"),
        "time": (hourly.time_hourly(fact), "start_time"),
        "songplays": (fact, "songplay_id"),
    })


def not_null_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Load the hourly fact unless rows lack a required column; those rows, with the columns they violate.

    If there are any, nothing is stored.
    """
    fact = hourly.fact_hourly(read_logs(spark, folder), read_songs(spark, folder))
    target = Target(spark, new_run_dir(spark, "gate"), {"songplays": SONGPLAYS})
    try:
        with target.load() as load:
            load.write_required("songplays", fact, hourly.REQUIRED_FACT_COLUMNS)
    except quality.NotNullViolation as refused:
        return refused.rows
    return quality.not_null_violations(fact.limit(0), hourly.REQUIRED_FACT_COLUMNS)


DISTINCT_ROWS_SQL = "SELECT DISTINCT * FROM log_events"

DEDUP_BY_KEY_SQL = """
SELECT song_id, title, artist_id, artist_name, artist_location, artist_latitude, artist_longitude, year,
       duration, num_songs, file_name
FROM (SELECT *, row_number() OVER (PARTITION BY song_id ORDER BY file_name NULLS FIRST, title NULLS FIRST,
                                   duration NULLS FIRST, artist_id NULLS FIRST) AS rn FROM song_catalogue)
WHERE rn = 1
"""

DISTINCT_PAGE_VALUES_SQL = "SELECT DISTINCT page FROM log_events"

COUNT_ROWS_SQL = """
SELECT 'log_events' AS table_name, count(*) AS row_count FROM log_events
UNION ALL SELECT 'song_catalogue', count(*) FROM song_catalogue
"""

COUNT_WHERE_SQL = f"""
SELECT count(*) FILTER (WHERE page = 'NextSong') AS plays,
       count(*) FILTER (WHERE page = 'NextSong' AND sessionId IS NULL) AS plays_null_session,
       count(*) FILTER (WHERE userId IS NULL OR userId = '') AS no_user,
       count(*) FILTER (WHERE regexp_extract(log_file, '(\\d{{4}}-\\d{{2}}-\\d{{2}})-events', 1)
                              <> strftime({START_TIME}, '%Y-%m-%d')) AS late_rows
FROM log_events
"""

NULL_KEY_CHECKS_SQL = f"""
SELECT table_name, key_column, row_count, null_keys, null_keys = 0 AS passed FROM (
  SELECT 'songplays' AS table_name, 'songplay_id' AS key_column, count(*) AS row_count,
         count(*) FILTER (WHERE songplay_id IS NULL) AS null_keys FROM ({FACT_HOURLY_SQL})
  UNION ALL SELECT 'users', 'user_id', count(*), count(*) FILTER (WHERE user_id IS NULL) FROM ({USERS_HOURLY_SQL})
  UNION ALL SELECT 'songs', 'song_id', count(*), count(*) FILTER (WHERE song_id IS NULL) FROM ({SONGS_HOURLY_SQL})
  UNION ALL SELECT 'artists', 'artist_id', count(*), count(*) FILTER (WHERE artist_id IS NULL) FROM ({ARTISTS_HOURLY_SQL})
  UNION ALL SELECT 'time', 'start_time', count(*), count(*) FILTER (WHERE start_time IS NULL) FROM ({TIME_HOURLY_SQL}))
"""

DUPLICATE_KEY_AUDIT_SQL = f"""
SELECT 'users' AS table_name, CAST(user_id AS VARCHAR) AS key_value, count(*) AS occurrences
FROM ({USERS_WAREHOUSE_SQL}) WHERE user_id IS NOT NULL GROUP BY 1, 2 HAVING count(*) > 1
UNION ALL SELECT 'song', song_id, count(*) FROM ({SONGS_WAREHOUSE_SQL})
WHERE song_id IS NOT NULL GROUP BY 1, 2 HAVING count(*) > 1
UNION ALL SELECT 'artist', artist_id, count(*) FROM ({ARTISTS_WAREHOUSE_SQL})
WHERE artist_id IS NOT NULL GROUP BY 1, 2 HAVING count(*) > 1
UNION ALL SELECT 'time', strftime(start_time, '%Y-%m-%d %H:%M:%S'), count(*) FROM ({TIME_HOURLY_SQL})
WHERE start_time IS NOT NULL GROUP BY 1, 2 HAVING count(*) > 1
UNION ALL SELECT 'songplays', songplay_id, count(*) FROM ({FACT_HOURLY_SQL})
WHERE songplay_id IS NOT NULL GROUP BY 1, 2 HAVING count(*) > 1
"""

NOT_NULL_GATE_SQL = f"""
SELECT *, list_filter([CASE WHEN songplay_id IS NULL THEN 'songplay_id' END,
                       CASE WHEN start_time IS NULL THEN 'start_time' END,
                       CASE WHEN user_id IS NULL THEN 'user_id' END], lambda x: x IS NOT NULL) AS violated
FROM ({FACT_HOURLY_SQL}) WHERE songplay_id IS NULL OR start_time IS NULL OR user_id IS NULL
"""
