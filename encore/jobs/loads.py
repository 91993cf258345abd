"""Loading the landed JSON files: scans, inferred reads, typed staging and rejects."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.sources import landing
from encore.sources.tables import JSON_PATHS, LANDING_LINES, LOAD_RUNS, STAGING_SONGS, read_table

# The month scanned by the prefix-scan job.
NOVEMBER_LOGS = "landing/log_data/2018/11/"

# Where a run's daily log files land, filled from the run's logical start.
RUN_DAY_TEMPLATE = "landing/log_data/{year}/{month}/{ds}-events"


def _landing(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, LANDING_LINES)


def scan_log_prefix(spark: SparkSession, folder: str, prefix: str = NOVEMBER_LOGS) -> DataFrame:
    """Every landed line of a file under ``prefix``, at any depth below it."""
    return landing.under_prefix(_landing(spark, folder), prefix).select("file_name", "line_no", "line")


def scan_run_day_logs(spark: SparkSession, folder: str, run_id: int | None = None) -> DataFrame:
    """Lines of the daily log files of one load run, found by rendering its path template.

    ``run_id`` defaults to the first load request (the smallest run id).
    Only file names starting with the rendered path are read.
    """
    runs = read_table(spark, folder, LOAD_RUNS)
    if run_id is None:
        run_id = runs.agg(F.min("run_id")).first()[0]
    run = runs.filter(F.col("run_id") == run_id).select("logical_start").first()
    if run is None:
        raise ValueError(f"no load run {run_id}")
    path = landing.render_path(RUN_DAY_TEMPLATE, run["logical_start"])
    return landing.under_prefix(_landing(spark, folder), path).select(
        F.lit(run_id).cast("long").alias("run_id"), "file_name", "line_no", "line"
    )


def infer_log_json(spark: SparkSession, folder: str) -> DataFrame:
    """The landed log files read as JSON lines with types inferred from the values."""
    return landing.infer_json_lines(landing.under_prefix(_landing(spark, folder), landing.LOG_PREFIX))


def stage_logs_by_name(spark: SparkSession, folder: str) -> DataFrame:
    """Log lines loaded into the typed staging layout by key name (rejects set aside)."""
    loaded, _ = landing.stage_logs_by_name(_landing(spark, folder))
    return loaded


def json_path_list(spark: SparkSession, folder: str) -> list[str]:
    """The ordered path list (a small configuration table)."""
    rows = read_table(spark, folder, JSON_PATHS).orderBy("position").select("path").collect()
    return [r["path"] for r in rows]


def stage_logs_by_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Log lines loaded into staging through the ordered path list (rejects set aside)."""
    loaded, _ = landing.stage_logs_by_paths(_landing(spark, folder), json_path_list(spark, folder))
    return loaded


def load_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Log lines that fail the by-name staging, one row per line and failing column."""
    _, rejects = landing.stage_logs_by_name(_landing(spark, folder))
    return rejects.select("file_name", "line_no", "column_name", "raw_value", "reason")


def stage_songs_cleaned(spark: SparkSession, folder: str) -> DataFrame:
    """Whole song files loaded into song staging with the warehouse text cleaning."""
    loaded, _ = landing.stage_songs_cleaned(_landing(spark, folder))
    return loaded


def landed_schema_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Every key and value type in the landed JSON, against the keys that loads expect."""
    return landing.schema_drift(_landing(spark, folder), json_path_list(spark, folder))


SCAN_LOG_PREFIX_SQL = f"""
SELECT file_name, line_no, line FROM landing_lines WHERE starts_with(file_name, '{NOVEMBER_LOGS}')
"""

SCAN_RUN_DAY_LOGS_SQL = """
WITH r AS (SELECT run_id, logical_start FROM load_runs ORDER BY run_id LIMIT 1)
SELECT r.run_id, l.file_name, l.line_no, l.line
FROM landing_lines l, r
WHERE starts_with(l.file_name, 'landing/log_data/' || strftime(r.logical_start, '%Y/%m/%Y-%m-%d') || '-events')
"""

LANDED_SCHEMA_DRIFT_SQL = f"""
WITH texts AS (
  SELECT 'log' AS source, file_name, line FROM landing_lines WHERE starts_with(file_name, '{landing.LOG_PREFIX}')
  UNION ALL
  SELECT 'song', file_name, string_agg(line, chr(10) ORDER BY line_no)
  FROM landing_lines WHERE starts_with(file_name, '{landing.SONG_PREFIX}') GROUP BY file_name
), objects AS (
  SELECT source, file_name, CAST(line AS JSON) AS o
  FROM texts WHERE json_valid(line) AND CASE WHEN json_valid(line) THEN json_type(line) END = 'OBJECT'
), wanted AS (
  SELECT 'log' AS source, regexp_extract(path, '\\[''(.*)''\\]', 1) AS key FROM json_paths
  UNION ALL SELECT 'song', unnest([{", ".join(f"'{name}'" for name in STAGING_SONGS.names)}])
), found AS (
  SELECT source, file_name, key, json_type(o, '$."' || key || '"') AS t
  FROM (SELECT *, unnest(json_keys(o)) AS key FROM objects)
  UNION ALL
  SELECT source, file_name, key, 'missing' FROM objects JOIN wanted USING (source) WHERE NOT list_contains(json_keys(o), key)
)
SELECT source, key,
       CASE WHEN t IN ('UBIGINT', 'BIGINT', 'HUGEINT', 'DOUBLE') THEN 'number' WHEN t = 'VARCHAR' THEN 'string' ELSE lower(t) END AS json_type,
       (source, key) IN (SELECT (source, key) FROM wanted) AS expected, count(*) AS objects, min(file_name) AS first_file
FROM found GROUP BY ALL
"""
