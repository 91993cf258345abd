"""Loading many days of the warehouse fact at the same time.

Every day is a load of its own and has its own range of numbers for the
generated key, so loads need not wait for each other to keep keys apart.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.operators.keys import with_identity
from encore.operators.tables import write_parquet
from encore.operators.target import LoadedBefore, Target
from encore.plans.warehouse import FACT_REQUIRED
from encore.session import new_run_dir

_RANGE = 40  # bits for the rows of a day; the day's number goes above them
_FIRST = dt.date(1970, 1, 1)


def load_fact_day(target: Target, day: dt.date, rows: DataFrame, stored: bool = False) -> None:
    """Append one day's fact rows with their keys; those without a required column go to quarantine.

    A day that was loaded before is left alone. Rows that are all rows of some stored
    files (``stored``) are not stored again to number them.
    """
    try:
        load = target.load(f"day {day.isoformat()}")
    except LoadedBefore:
        return
    with load:
        numbered = with_identity(rows, "songplay_id", start=(day - _FIRST).days << _RANGE, stored=stored)
        load.write_required("songplay", numbered.select("songplay_id", *rows.columns), FACT_REQUIRED, "songplay_quarantine")


def backfill_days(target: Target, candidates: DataFrame, at_once: int = 4) -> None:
    """Load the fact ``candidates`` by the date of their ``start_time``, several days at the same time.

    They are computed once and stored by day, so each load reads only its own rows.
    """
    path = new_run_dir(candidates.sparkSession, "by-day")
    write_parquet(candidates.withColumn("_day", F.col("start_time").cast("date")), path, ["_day"], "errorifexists", ["session_id"])
    by_day = candidates.sparkSession.read.parquet(path)
    days = [row["_day"] for row in by_day.select("_day").distinct().collect()]
    with ThreadPoolExecutor(max_workers=at_once) as pool:
        loads = [
            pool.submit(load_fact_day, target, day, by_day.filter(F.col("_day") == F.lit(day)).select(*candidates.columns), True)
            for day in days
        ]
        for load in loads:
            load.result()
