"""Runnable jobs over a folder of input tables.

Each public job is a function ``(spark, folder) -> DataFrame`` that reads the
raw input tables stored as Parquet under ``folder`` and returns its result.
Where a job's result can be stated in SQL, the module carries that SQL as a
constant named after what it computes (DuckDB dialect, over the input tables
as views); the test suite compares the job with it.
"""
