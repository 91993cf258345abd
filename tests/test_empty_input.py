"""Jobs over input tables that exist but hold no rows."""

import pytest

from encore.jobs import analytics, audits, columns, loads, star

TABLES = ["log_events", "song_catalogue", "landing_lines", "json_paths", "quality_rules", "load_runs"]


@pytest.fixture(scope="module")
def empty_folder(spark, sf0001, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("empty-input"))
    for t in TABLES:
        src = spark.read.parquet(f"{sf0001}/{t}.parquet")
        keep = src if t in ("json_paths", "quality_rules") else src.limit(0)
        keep.write.parquet(f"{folder}/{t}.parquet")
    return folder


JOBS = [
    star.fact_hourly, star.fact_lake, star.users_warehouse, star.time_lake, star.earliest_times_top5,
    columns.calendar_parts, columns.identity_keys, audits.count_rows, audits.dedup_by_key,
    analytics.top_songs_by_plays, analytics.top_artists_by_plays, analytics.catalogue_match_rate,
    analytics.session_gap_windows, analytics.users_level_history, analytics.identity_stitching,
    analytics.plays_rollup, analytics.listening_streaks, loads.stage_logs_by_name, loads.infer_log_json,
]


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_job_on_empty_tables(spark, empty_folder, job):
    out = job(spark, empty_folder)
    rows = out.collect()
    if job is audits.count_rows:
        assert sorted((r["table_name"], r["row_count"]) for r in rows) == [("log_events", 0), ("song_catalogue", 0)]
    else:
        assert rows == []


def test_empty_tables_pass_null_key_checks(spark, empty_folder):
    rows = audits.null_key_checks(spark, empty_folder).collect()
    assert len(rows) == 5 and all(r["passed"] and r["row_count"] == 0 for r in rows)
