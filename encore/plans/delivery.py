"""Log delivery audits: which daily log files carry rows from earlier days."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.functions.clock import event_date, millis_time

# The day a log file is named after: 'log_data/YYYY/MM/YYYY-MM-DD-events-NNN.json'.
_FILE_DAY = r"(\d{4}-\d{2}-\d{2})-events"


def file_date(path: str | Column = "log_file") -> Column:
    path = F.col(path) if isinstance(path, str) else path
    return F.to_date(F.nullif(F.regexp_extract(path, _FILE_DAY, 1), F.lit("")))


def late_file_audit(logs: DataFrame) -> DataFrame:
    """Per log file: its date, rows, rows from an earlier day, how many days late, time span."""
    x = logs.select("log_file", "ts", file_date().alias("file_date"), event_date("ts").alias("_d"))
    late = F.col("_d") < F.col("file_date")
    per_file = x.groupBy("log_file", "file_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(late).alias("late_rows"),
        F.min(F.when(late, F.col("_d"))).alias("_earliest_late"),
        F.min("ts").alias("_first"),
        F.max("ts").alias("_last"),
    )
    return per_file.select(
        "log_file", "file_date", "rows", "late_rows",
        F.coalesce(F.datediff("file_date", "_earliest_late"), F.lit(0)).alias("max_days_late"),
        millis_time("_first").alias("first_at"), millis_time("_last").alias("last_at"),
    )
