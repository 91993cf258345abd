"""Jobs that load into a lasting target, run after run.

``target`` is the location of the stored tables; runs that name the same one
continue where the last one stopped. Without it a job starts a new one in the
shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.jobs.loads import RUN_DAY_TEMPLATE, json_path_list
from encore.jobs.star import (
    ARTISTS_HOURLY_SQL, FACT_HOURLY_SQL, FACT_WAREHOUSE_CANDIDATES_SQL, SONGS_HOURLY_SQL, USERS_HOURLY_SQL,
)
from encore.operators.target import Target
from encore.plans import arrivals, backfill, sql_loads, warehouse
from encore.plans.loads import SONGPLAY_IDENTITY, staged_songs
from encore.plans.staging import songs_within_width, stage_events
from encore.session import new_run_dir
from encore.sources import landing
from encore.sources.tables import LANDING_LINES, LOAD_RUNS, LOG_KEYS, read_logs, read_songs, read_table


def run_day_star_loads(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Load each day's landed log files in a run of its own into one lasting star; what every run added.

    One run per UTC date of the load requests, in date order. A repeated run adds nothing.
    """
    star = sql_loads.star_target(spark, target or new_run_dir(spark, "days"))
    lines, paths = read_table(spark, folder, LANDING_LINES), json_path_list(spark, folder)
    requested = read_table(spark, folder, LOAD_RUNS).select(F.col("logical_start").cast("date").alias("day")).distinct()
    days = sorted(row.day for row in requested.collect())  # one row for each day of the log
    sql_loads.load_catalogue(star, staged_songs(read_songs(spark, folder)))
    for day in days:
        sql_loads.load_day(star, day, landing.under_prefix(lines, landing.render_path(RUN_DAY_TEMPLATE, day)), paths)
    return spark.createDataFrame(sql_loads.day_report(star, days), sql_loads.DAY_REPORT)


def sql_text_loads(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Load the star twice from SQL texts, one of which does not fit its table and is refused."""
    star = sql_loads.star_target(spark, target or new_run_dir(spark, "texts"))
    with star.load() as load:
        load.write("staging_events", stage_events(read_logs(spark, folder)).select(*LOG_KEYS), replaces=True)
        load.write("staging_songs", staged_songs(songs_within_width(read_songs(spark, folder))), replaces=True)
    steps = [*sql_loads.STAR_LOADS, sql_loads.SqlLoad("songs", "SELECT song_id FROM staging_songs", replaces=True)]
    report = [
        (run, position, *row) for run in (1, 2) for position, row in enumerate(sql_loads.run_texts(star, steps), start=1)
    ]
    return spark.createDataFrame(report, "run int, position int, table_name string, status string, row_count long")


def growing_log_profile(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Profile every log column after each day's files: rows, NULLs and estimated distinct values so far."""
    return arrivals.profile_arrivals(read_logs(spark, folder), Target(spark, target or new_run_dir(spark, "profile")))


def parallel_day_loads(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Backfill the warehouse plays fact with several days loading at the same time; the stored fact."""
    stored = Target(spark, target or new_run_dir(spark, "backfill"), {"songplay": SONGPLAY_IDENTITY})
    backfill.backfill_days(stored, warehouse.fact_candidates(read_logs(spark, folder), read_songs(spark, folder)))
    return stored.table("songplay")


_STAR_COUNTS = f"""
SELECT 1 AS position, 'songplays' AS table_name, count(*) AS n FROM ({FACT_HOURLY_SQL})
  WHERE songplay_id IS NOT NULL AND start_time IS NOT NULL AND user_id IS NOT NULL
UNION ALL SELECT 2, 'users', count(*) FROM ({USERS_HOURLY_SQL})
UNION ALL SELECT 3, 'songs', count(*) FROM ({SONGS_HOURLY_SQL})
UNION ALL SELECT 4, 'artists', count(*) FROM ({ARTISTS_HOURLY_SQL})
UNION ALL SELECT 5, 'time', count(*) FROM ({FACT_HOURLY_SQL})
  WHERE songplay_id IS NOT NULL AND start_time IS NOT NULL AND user_id IS NOT NULL
UNION ALL SELECT 6, 'songs', count(*) FROM ({SONGS_HOURLY_SQL})
"""

SQL_TEXT_LOADS_SQL = f"""
SELECT CAST(run AS INTEGER) AS run, CAST(position AS INTEGER) AS position, table_name,
       CASE WHEN position = 6 THEN 'refused' ELSE 'loaded' END AS status,
       CASE WHEN table_name IN ('songplays', 'time') THEN n * run ELSE n END AS row_count
FROM ({_STAR_COUNTS}), (VALUES (1), (2)) r(run)
"""

# The stored fact without its generated key.
PARALLEL_DAY_LOADS_SQL = f"""
SELECT * FROM ({FACT_WAREHOUSE_CANDIDATES_SQL}) WHERE user_id IS NOT NULL AND song_id IS NOT NULL AND artist_id IS NOT NULL
"""
