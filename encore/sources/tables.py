"""Readers for the raw input tables and the column layouts of the star schema.

Inputs are Parquet datasets named after the table under one folder. Readers
return lazy DataFrames, so Catalyst prunes columns and pushes filters down
into the Parquet scan of every query that uses them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

LOG_EVENTS = "log_events"
SONG_CATALOGUE = "song_catalogue"
CATALOGUE_DELIVERIES = "catalogue_deliveries"
LANDING_LINES = "landing_lines"
JSON_PATHS = "json_paths"
QUALITY_RULES = "quality_rules"
LOAD_RUNS = "load_runs"

# The play page of the activity log.
PLAY_PAGE = "NextSong"

# The 18 keys of a log record, in the staging column order of the log staging table.
LOG_KEYS = [
    "artist", "auth", "firstName", "gender", "itemInSession", "lastName", "length",
    "level", "location", "method", "page", "registration", "sessionId", "song",
    "status", "ts", "userAgent", "userId",
]

# Text columns of a log record.
LOG_TEXT_COLUMNS = [
    "artist", "auth", "firstName", "gender", "lastName", "level", "location",
    "method", "page", "song", "userAgent", "userId",
]

# Text columns of a catalogue record.
SONG_TEXT_COLUMNS = ["song_id", "title", "artist_id", "artist_name", "artist_location", "file_name"]

# Typed layout of the log staging table (staging_events).
STAGING_EVENTS = T.StructType([
    T.StructField("artist", T.StringType()),
    T.StructField("auth", T.StringType()),
    T.StructField("firstName", T.StringType()),
    T.StructField("gender", T.StringType()),
    T.StructField("itemInSession", T.IntegerType()),
    T.StructField("lastName", T.StringType()),
    T.StructField("length", T.DoubleType()),
    T.StructField("level", T.StringType()),
    T.StructField("location", T.StringType()),
    T.StructField("method", T.StringType()),
    T.StructField("page", T.StringType()),
    T.StructField("registration", T.DoubleType()),
    T.StructField("sessionId", T.IntegerType()),
    T.StructField("song", T.StringType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("ts", T.LongType()),
    T.StructField("userAgent", T.StringType()),
    T.StructField("userId", T.IntegerType()),
])

# Typed layout of the song staging table (staging_songs), in the order of the song DDL.
STAGING_SONGS = T.StructType([
    T.StructField("song_id", T.StringType()),
    T.StructField("num_songs", T.IntegerType()),
    T.StructField("title", T.StringType()),
    T.StructField("artist_name", T.StringType()),
    T.StructField("artist_latitude", T.DoubleType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("duration", T.DoubleType()),
    T.StructField("artist_id", T.StringType()),
    T.StructField("artist_longitude", T.DoubleType()),
    T.StructField("artist_location", T.StringType()),
])

# Layout of the raw activity-log table: the staged record plus the file it came from.
RAW_LOG = T.StructType(
    [f if f.name != "userId" else T.StructField("userId", T.StringType()) for f in STAGING_EVENTS]
    + [T.StructField("log_file", T.StringType())]
)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one input table stored as Parquet under ``folder``."""
    return spark.read.parquet(table_path(folder, name))


def read_logs(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, LOG_EVENTS)


def read_songs(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, SONG_CATALOGUE)
