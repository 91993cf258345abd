"""Hour-sliced reloads and the replay of the scheduler's hourly load requests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.jobs.star import FACT_HOURLY_SQL
from encore.plans.incremental import read_hourly_fact, replace_hours, replay_requests
from encore.session import new_run_dir
from encore.sources.tables import LOAD_RUNS, read_logs, read_songs, read_table

# The span of hours the reload job loads, and the hours it reloads afterwards.
FIRST_HOUR = dt.datetime(2018, 11, 1, 0, 0)
LAST_HOUR = dt.datetime(2018, 12, 31, 23, 0)
RELOADED_HOURS = [dt.datetime(2018, 11, 20, 0, 0), dt.datetime(2018, 12, 31, 23, 0)]


def _hours(first: dt.datetime, last: dt.datetime) -> list[dt.datetime]:
    n = int((last - first).total_seconds() // 3600) + 1
    return [first + dt.timedelta(hours=i) for i in range(n)]


def hour_slice_reload(spark: SparkSession, folder: str) -> DataFrame:
    """Load every hour once, reload two hours twice more; the target read back is unchanged by reloads."""
    logs, songs = read_logs(spark, folder), read_songs(spark, folder)
    target = new_run_dir(spark, "hour-slices") + "/songplays"
    replace_hours(spark, logs, songs, target, _hours(FIRST_HOUR, LAST_HOUR))
    for _ in range(2):
        replace_hours(spark, logs, songs, target, RELOADED_HOURS)
    return read_hourly_fact(spark, target)


def hourly_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Replay every load request (retries and backfills included); per hour, requests and stored plays."""
    logs, songs = read_logs(spark, folder), read_songs(spark, folder)
    runs = read_table(spark, folder, LOAD_RUNS)
    # The request log is a small scheduler table (one row per hourly request).
    ordered = runs.orderBy("requested_at", "run_id").select("run_id", "logical_start").collect()
    target = new_run_dir(spark, "backfill") + "/songplays"
    replay_requests(spark, logs, songs, target, [(r["run_id"], r["logical_start"]) for r in ordered])
    stored = read_hourly_fact(spark, target).groupBy("hour_start").agg(F.count(F.lit(1)).alias("plays"))
    requested = runs.groupBy(F.col("logical_start").alias("hour_start")).agg(F.count(F.lit(1)).alias("runs"))
    return requested.join(stored, "hour_start", "left").select(
        "hour_start", "runs", F.coalesce("plays", F.lit(0)).cast("long").alias("plays")
    )


HOUR_SLICE_RELOAD_SQL = f"""
SELECT *, date_trunc('hour', start_time) AS hour_start FROM ({FACT_HOURLY_SQL})
WHERE start_time >= TIMESTAMP '2018-11-01 00:00:00' AND start_time < TIMESTAMP '2019-01-01 00:00:00'
"""

HOURLY_BACKFILL_SQL = f"""
SELECT r.hour_start, r.runs, coalesce(p.plays, 0) AS plays
FROM (SELECT logical_start AS hour_start, count(*) AS runs FROM load_runs GROUP BY 1) r
LEFT JOIN (SELECT date_trunc('hour', start_time) AS hour_start, count(*) AS plays FROM ({FACT_HOURLY_SQL}) GROUP BY 1) p
  ON r.hour_start = p.hour_start
"""

