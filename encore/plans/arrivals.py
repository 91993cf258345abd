"""Figures over a growing log, kept up to date from each day's new files alone.

Rows arrive with the log file that held them; files named after the same date
arrive together. What an arrival adds is stored at a target, small and
mergeable, so that later arrivals never read its files again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from encore.operators.target import Target

_SKETCH_BITS = 14  # a standard error of 0.8 % for distinct counts


def file_date(log_file: str | Column = "log_file") -> Column:
    """The date in the name of a daily log file."""
    return F.regexp_extract(log_file, r"(\d{4}-\d{2}-\d{2})-events", 1).cast("date")


def not_arrived(logs: DataFrame, target: Target, table: str) -> DataFrame:
    """Log rows of the dates that a stored table has nothing from, with their ``file_date``."""
    dated = logs.withColumn("file_date", file_date())
    if table not in target.tables():
        return dated
    known = [row.file_date for row in target.table(table).select("file_date").distinct().collect()]  # one row a day
    return dated.filter(~F.col("file_date").isin(known)) if known else dated


def profile_arrivals(logs: DataFrame, target: Target, table: str = "column_profiles") -> DataFrame:
    """Profile every column after each arrival: rows, NULLs and distinct values received so far.

    New arrivals are read once, together, and stored as counts and a sketch of the
    distinct values of each column. Merging sketches gives the distinct values of all
    arrivals within a few percent. Arrivals that are stored already are not read for it.
    """
    columns = [c for c in logs.columns if c != "log_file"]
    new = not_arrived(logs, target, table)
    figures = [
        F.struct(
            F.lit(c).alias("column_name"), F.count(F.lit(1)).alias("row_count"), F.count_if(F.col(c).isNull()).alias("null_count"),
            # Hashes, because a sketch passes over empty text and takes no fractions.
            F.hll_sketch_agg(F.when(F.col(c).isNotNull(), F.xxhash64(c)), F.lit(_SKETCH_BITS)).alias("sketch"),
        )
        for c in columns
    ]
    with target.load() as load:
        load.write(table, new.groupBy("file_date").agg(F.array(*figures).alias("_f")).select("file_date", F.inline("_f")))
    so_far = Window.partitionBy("column_name").orderBy("file_date")
    return target.table(table).select(
        "file_date", "column_name", F.sum("row_count").over(so_far).alias("row_count"),
        F.sum("null_count").over(so_far).alias("null_count"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch").over(so_far)).alias("distinct_values"),
    )
