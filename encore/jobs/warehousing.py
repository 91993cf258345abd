"""Jobs that write tables: whole loads of each profile, load modes and round trips.

Every job writes below a fresh folder in the shared location named by
``spark.checkpoint.dir`` and returns what it reads back from storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.jobs._sql import SONGS_WITHIN_WIDTH, STAGED_EVENTS, USER_ID
from encore.jobs.loads import json_path_list
from encore.jobs.star import (
    ARTISTS_HOURLY_SQL, FACT_HOURLY_SQL, MATCH_EXACT_SQL, SONGS_HOURLY_SQL, USERS_HOURLY_SQL, USERS_LAKE_SQL,
)
from encore.operators.quality import enforce, require_not_null
from encore.operators.tables import TableSet, stored_aside
from encore.operators.target import Target
from encore.plans import hourly, lake, warehouse
from encore.plans.loads import (
    HOURLY_TABLES, LAKE_TABLES, SONGPLAY_IDENTITY, USERS, HourlyLoad, WarehouseLoad, run_lake_load,
    staged_songs,
)
from encore.plans.loads import erase_users as delete_users
from encore.plans.audience import cancellations
from encore.functions.text import any_over_width
from encore.plans.staging import as_json_inferred, songs_within_width, stage_events
from encore.sources import landing
from encore.sources.files import read_lake_sources, with_all_keys
from encore.session import new_run_dir
from encore.sources.tables import (
    LANDING_LINES, LOG_KEYS, LOG_TEXT_COLUMNS, QUALITY_RULES, STAGING_EVENTS, STAGING_SONGS, read_logs, read_songs,
    read_table,
)


def _tables(spark: SparkSession, label: str) -> TableSet:
    return TableSet(spark, new_run_dir(spark, label))


def _inputs(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return read_logs(spark, folder), read_songs(spark, folder)


# ---------------------------------------------------------------- hourly profile

def hourly_star_load(spark: SparkSession, folder: str) -> DataFrame:
    """One hourly run into empty tables, quality checks as a gate; row counts of the seven tables."""
    logs, songs = _inputs(spark, folder)
    load = HourlyLoad(_tables(spark, "hourly"))
    load.run(logs, songs, read_table(spark, folder, QUALITY_RULES), gate=True)
    return load.counts()


def quality_checks(spark: SparkSession, folder: str) -> DataFrame:
    """The configured checks evaluated against one hourly run; fails on any mismatch.

    The report is built first; a failing rule then fails the job, naming the
    table and check index of the failing rule with the smallest id.
    """
    logs, songs = _inputs(spark, folder)
    load = HourlyLoad(_tables(spark, "checks"))
    report = load.run(logs, songs, read_table(spark, folder, QUALITY_RULES), gate=False)
    enforce(report)
    return report


def create_star_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Create-if-missing after a load keeps every table and its rows."""
    logs, songs = _inputs(spark, folder)
    load = HourlyLoad(_tables(spark, "create"))
    load.run(logs, songs, read_table(spark, folder, QUALITY_RULES), gate=True)
    load.create_tables()
    counts = load.counts()
    widths = spark.createDataFrame(
        [(name, len(load.tables.columns(name))) for name in HOURLY_TABLES], "table_name string, column_count int"
    )
    return widths.join(counts, "table_name").select("table_name", "column_count", "row_count")


def reset_star_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Drop and recreate the hourly tables after a load, then load again.

    Returns, per table, the rows after the first load, right after the reset
    (always 0) and after the reload (equal to the first load: nothing survives
    a reset).
    """
    logs, songs = _inputs(spark, folder)
    rules = read_table(spark, folder, QUALITY_RULES)
    load = HourlyLoad(_tables(spark, "reset"))
    load.run(logs, songs, rules, gate=True)
    first = load.counts().withColumnRenamed("row_count", "first_load")
    load.tables.drop_and_create(HOURLY_TABLES)
    emptied = load.counts().withColumnRenamed("row_count", "after_reset")
    load.run(logs, songs, rules, gate=True)
    again = load.counts().withColumnRenamed("row_count", "after_reload")
    return first.join(emptied, "table_name").join(again, "table_name").select(
        "table_name", "first_load", "after_reset", "after_reload"
    )


def repeated_append_runs(spark: SparkSession, folder: str, runs: int = 3) -> DataFrame:
    """Row counts after each of several hourly runs over unchanged input."""
    logs, songs = _inputs(spark, folder)
    rules = read_table(spark, folder, QUALITY_RULES)
    load = HourlyLoad(_tables(spark, "repeat"))
    reports = []
    for run in range(1, runs + 1):
        load.run(logs, songs, rules, gate=True)
        reports.append(load.counts().withColumn("run", F.lit(run)))
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out.select("table_name", "run", "row_count")


def stage_replace(spark: SparkSession, folder: str) -> DataFrame:
    """Two replacing loads of the log staging table leave exactly one copy of the input."""
    tables = _tables(spark, "stage-replace")
    tables.create_if_missing({"staging_events": STAGING_EVENTS})
    logs = read_logs(spark, folder)
    for _ in range(2):
        tables.replace("staging_events", stage_events(logs).select(*LOG_KEYS))
    return tables.table("staging_events")


def stage_append(spark: SparkSession, folder: str) -> DataFrame:
    """Two appending loads of both staging tables hold two copies of each input."""
    tables = _tables(spark, "stage-append")
    tables.create_if_missing({"staging_events": STAGING_EVENTS, "staging_songs": STAGING_SONGS})
    logs, songs = _inputs(spark, folder)
    for _ in range(2):
        tables.append("staging_events", stage_events(logs).select(*LOG_KEYS))
        tables.append("staging_songs", staged_songs(songs))
    return tables.row_counts(["staging_events", "staging_songs"])


def _copies(stored: DataFrame) -> DataFrame:
    return stored.groupBy(*stored.columns).agg(F.count(F.lit(1)).alias("copies"))


def dimension_append(spark: SparkSession, folder: str) -> DataFrame:
    """Two appending loads of the users dimension: every row stored twice."""
    tables = _tables(spark, "dim-append")
    tables.create_if_missing({"users": USERS})
    users = hourly.users_hourly(read_logs(spark, folder))
    for _ in range(2):
        tables.append("users", users)
    return _copies(tables.table("users"))


def dimension_replace(spark: SparkSession, folder: str) -> DataFrame:
    """Two replacing loads of the users dimension: every row stored once.

    Each load is computed and stored aside before the old rows are dropped,
    so a load that fails leaves the previous rows in place.
    """
    tables = _tables(spark, "dim-replace")
    tables.create_if_missing({"users": USERS})
    users = hourly.users_hourly(read_logs(spark, folder))
    for _ in range(2):
        tables.replace("users", users)
    return _copies(tables.table("users"))


# ---------------------------------------------------------------- warehouse profile

def warehouse_star_load(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """One warehouse run: staging by position, fact, dimensions, rejects; what its tables hold then.

    Runs that name the same ``target`` add to the tables there, in any session.
    """
    logs, songs = _inputs(spark, folder)
    load = WarehouseLoad(TableSet(spark, target or new_run_dir(spark, "warehouse")))
    load.run(logs, songs, paths=json_path_list(spark, folder))
    return load.counts()


def insert_by_position(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct warehouse fact candidates inserted by position with a generated identity key."""
    tables = _tables(spark, "insert")
    tables.create_if_missing({"songplay": SONGPLAY_IDENTITY})
    candidates = stored_aside(warehouse.fact_candidates(*_inputs(spark, folder)))
    require_not_null(candidates, warehouse.FACT_REQUIRED, "songplay")
    tables.insert_by_position("songplay", candidates, warehouse.CANDIDATE_COLUMNS, identity="songplay_id")
    return tables.table("songplay")


# ---------------------------------------------------------------- lake profile

def _lake_inputs(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """The log and catalogue with the types JSON inference gives (integers as bigint)."""
    logs, songs = _inputs(spark, folder)
    return as_json_inferred(logs), as_json_inferred(songs)


def lake_star_load(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """The lake job: five Parquet tables stored at ``target``, registered as views; counts read back."""
    logs, songs = _lake_inputs(spark, folder)
    return run_lake_load(spark, logs, songs, target or new_run_dir(spark, "lake")).row_counts(LAKE_TABLES)


def lake_load_from_files(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """The lake job from JSON files below ``log_data`` and ``song_data`` in ``folder``, types inferred."""
    logs, songs = with_all_keys(*read_lake_sources(spark, f"{folder}/log_data", f"{folder}/song_data"))
    return run_lake_load(spark, logs, songs, target or new_run_dir(spark, "lake-files")).row_counts(LAKE_TABLES)


def lake_overwrite_rerun(spark: SparkSession, folder: str) -> DataFrame:
    """Two lake runs into one location: the second replaces the first, counts unchanged."""
    logs, songs = _lake_inputs(spark, folder)
    output = new_run_dir(spark, "lake-rerun")
    first, second = (
        run_lake_load(spark, logs, songs, output).row_counts(LAKE_TABLES).withColumnRenamed("row_count", f"{run}_count")
        for run in ("first", "second")
    )
    return first.join(second, "table_name").select("table_name", "first_count", "second_count")


def write_songs_partitioned(spark: SparkSession, folder: str) -> DataFrame:
    """Songs stored partitioned by year and artist, and read back with every value unchanged."""
    target = Target(spark, new_run_dir(spark, "songs-partitioned"))
    with target.load() as load:
        load.write("song_table", lake.songs_lake(read_songs(spark, folder)), True, ["year", "artist_id"], ["song_id"], small_partitions=True)
    return target.table("song_table")


def write_plays_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Plays and time written partitioned by year and month of the play; rows per partition."""
    logs, songs = _lake_inputs(spark, folder)
    stored_at = run_lake_load(spark, logs, songs, new_run_dir(spark, "lake-monthly"), plays_by_month=True)
    parts = []
    for name in ("songplays_table", "time_table"):
        stored = stored_at.table(name)
        parts.append(
            stored.groupBy(F.col("year").cast("int").alias("year"), F.col("month").cast("int").alias("month"))
            .agg(F.count(F.lit(1)).alias("row_count"))
            .select(F.lit(name).alias("table_name"), "year", "month", "row_count")
        )
    return parts[0].unionByName(parts[1])


def erase_users(spark: SparkSession, folder: str, users: DataFrame | None = None) -> DataFrame:
    """Erase users from the stored log and lake tables; by default those who cancelled."""
    logs, songs = _inputs(spark, folder)
    lake_logs, lake_songs = _lake_inputs(spark, folder)
    tables = _tables(spark, "erase")
    for name, rows in {
        "log_table": logs,
        "users_table": lake.users_lake(lake_logs),
        "songplays_table": lake.fact_lake(lake_logs, lake_songs),
    }.items():
        tables.create_if_missing({name: rows.schema})
        tables.replace(name, rows)
    return delete_users(
        tables, cancellations(logs) if users is None else users,
        {"log_table": "userId", "users_table": "user_id", "songplays_table": "user_id"},
    )


# Monthly plays per level over the registered lake views.
MONTHLY_PLAYS_BY_LEVEL = """
SELECT level, substring(start_time, 1, 7) AS month, count(*) AS plays,
       count(song_id) AS matched, count(DISTINCT user_id) AS listeners
FROM songplays_table
GROUP BY level, substring(start_time, 1, 7)
"""


def views_sql_query(spark: SparkSession, folder: str) -> DataFrame:
    """The lake tables registered as views, then a monthly plays question answered in SQL."""
    logs, songs = _lake_inputs(spark, folder)
    run_lake_load(spark, logs, songs, new_run_dir(spark, "lake-views"))
    return spark.sql(MONTHLY_PLAYS_BY_LEVEL)


VIEWS_SQL_QUERY_SQL = """
SELECT level, substring(strftime(make_timestamp((ts // 1000) * 1000000), '%Y-%m-%d %H:%M:%S'), 1, 7) AS month,
       count(*) AS plays, count(s.song_id) AS matched, count(DISTINCT userId) AS listeners
FROM (SELECT * FROM log_events WHERE page = 'NextSong') e
LEFT JOIN song_catalogue s ON e.song = s.title AND e.artist = s.artist_name AND e.length = s.duration
GROUP BY 1, 2
"""



def landed_hourly_star_load(spark: SparkSession, folder: str) -> DataFrame:
    """The hourly load run from the landed JSON files themselves, rejects set aside.

    Log lines are staged by key name and song files as whole objects; lines
    and files that do not load, and rows with text over 256 bytes, are
    rejects. The star is then built from that staging exactly as the hourly
    load builds it. Returns table_name and row_count for the seven tables,
    the rejected log lines and song files, and the failing quality checks.
    """
    lines = read_table(spark, folder, LANDING_LINES)
    events, log_rejects = landing.stage_logs_by_name(lines)
    events = events.filter(~any_over_width([c for c in LOG_TEXT_COLUMNS if c != "userId"]))
    songs, song_rejects = landing.stage_songs(lines)
    load = HourlyLoad(_tables(spark, "landed-hourly"))
    report = load.run_staged(events, songs_within_width(songs), read_table(spark, folder, QUALITY_RULES), gate=False)
    extra = spark.createDataFrame(
        [
            ("rejected_log_lines", log_rejects.select("file_name", "line_no").distinct().count()),
            ("rejected_song_files", song_rejects.count()),
            ("failed_checks", report.filter(~F.col("passed")).count()),
        ],
        "table_name string, row_count bigint",
    )
    return load.counts().unionByName(extra)


# A stored user id text as the integer it gives, for the users who cancelled.
_GONE = f"""
  try_cast(CASE WHEN regexp_full_match(trim({{0}}), '[0-9]+') THEN trim({{0}}) END AS INTEGER)
    IN (SELECT user_id FROM (SELECT *, {USER_ID} AS user_id FROM log_events)
        WHERE page = 'Cancellation Confirmation' AND user_id IS NOT NULL)
"""

ERASE_USERS_SQL = f"""
SELECT table_name, count(*) AS rows_before, count(*) FILTER (gone) AS rows_erased,
       count(*) - count(*) FILTER (gone) AS rows_after
FROM (
  SELECT 'log_table' AS table_name, coalesce({_GONE.format("userId")}, false) AS gone FROM log_events
  UNION ALL SELECT 'users_table', coalesce({_GONE.format("user_id")}, false) FROM ({USERS_LAKE_SQL})
  UNION ALL SELECT 'songplays_table', coalesce({_GONE.format("userId")}, false) FROM ({MATCH_EXACT_SQL})
) GROUP BY table_name
"""

_LAKE_COUNTS = f"""
SELECT 'song_table' AS table_name, count(DISTINCT song_id) AS row_count FROM song_catalogue
UNION ALL SELECT 'artist_table', count(DISTINCT artist_id) FROM song_catalogue
UNION ALL SELECT 'users_table', count(*) FROM ({USERS_LAKE_SQL})
UNION ALL SELECT 'time_table', count(*) FROM log_events WHERE page = 'NextSong'
UNION ALL SELECT 'songplays_table', count(*) FROM ({MATCH_EXACT_SQL})
"""

LAKE_STAR_LOAD_SQL = _LAKE_COUNTS

LAKE_OVERWRITE_RERUN_SQL = f"SELECT table_name, row_count AS first_count, row_count AS second_count FROM ({_LAKE_COUNTS})"

WRITE_PLAYS_BY_MONTH_SQL = f"""
SELECT 'songplays_table' AS table_name, CAST(year(t) AS INTEGER) AS year, CAST(month(t) AS INTEGER) AS month,
       count(*) AS row_count
FROM (SELECT make_timestamp((ts // 1000) * 1000000) AS t FROM ({MATCH_EXACT_SQL})) GROUP BY 1, 2, 3
UNION ALL
SELECT 'time_table', CAST(year(t) AS INTEGER), CAST(month(t) AS INTEGER), count(*)
FROM (SELECT make_timestamp((ts // 1000) * 1000000) AS t FROM log_events WHERE page = 'NextSong') GROUP BY 1, 2, 3
"""

STAGE_APPEND_SQL = f"""
SELECT 'staging_events' AS table_name, 2 * count(*) AS row_count FROM ({STAGED_EVENTS})
UNION ALL SELECT 'staging_songs', 2 * count(*) FROM song_catalogue
"""

DIMENSION_APPEND_SQL = f"SELECT *, 2 AS copies FROM ({USERS_HOURLY_SQL})"

DIMENSION_REPLACE_SQL = f"SELECT *, 1 AS copies FROM ({USERS_HOURLY_SQL})"

_HOURLY_COUNTS = f"""
SELECT 'staging_events' AS table_name, count(*) AS row_count FROM ({STAGED_EVENTS})
UNION ALL SELECT 'staging_songs', count(*) FROM ({SONGS_WITHIN_WIDTH})
UNION ALL SELECT 'songplays', count(*) FROM ({FACT_HOURLY_SQL})
  WHERE songplay_id IS NOT NULL AND start_time IS NOT NULL AND user_id IS NOT NULL
UNION ALL SELECT 'users', count(*) FROM ({USERS_HOURLY_SQL})
UNION ALL SELECT 'songs', count(*) FROM ({SONGS_HOURLY_SQL})
UNION ALL SELECT 'artists', count(*) FROM ({ARTISTS_HOURLY_SQL})
UNION ALL SELECT 'time', count(*) FROM ({FACT_HOURLY_SQL})
  WHERE songplay_id IS NOT NULL AND start_time IS NOT NULL AND user_id IS NOT NULL
"""

HOURLY_STAR_LOAD_SQL = _HOURLY_COUNTS

CREATE_STAR_TABLES_SQL = f"""
SELECT c.table_name, CAST(w.column_count AS INTEGER) AS column_count, c.row_count
FROM ({_HOURLY_COUNTS}) c JOIN (VALUES ('staging_events', 18), ('staging_songs', 10), ('songplays', 9), ('users', 5),
  ('songs', 5), ('artists', 5), ('time', 7)) w(table_name, column_count) USING (table_name)
"""
