"""Landed JSON loads against a plain-Python statement of the staging rules."""

import json

import duckdb
import pytest

from json_rules import STAGING, by_name, stage_line
from encore.jobs import loads


def _brute(folder):
    lines = duckdb.sql(
        f"SELECT file_name, line_no, line FROM '{folder}/landing_lines.parquet' "
        "WHERE starts_with(file_name, 'landing/log_data/')"
    ).fetchall()
    rows, rejects = [], []
    for f, n, line in lines:
        if line.strip(" \t\r\n") == "":
            continue
        row, rj = stage_line(line, by_name)
        if row:
            rows.append(row)
        rejects += [(f, n) + r for r in rj]
    return rows, rejects


def _norm(rows):
    return sorted((tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in rows), key=str)


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_stage_by_name_and_rejects_match_the_rules(spark, data_root, which):
    folder = f"{data_root}/{which}"
    rows, rejects = _brute(folder)
    got = [tuple(r) for r in loads.stage_logs_by_name(spark, folder).collect()]
    got_rejects = [tuple(r) for r in loads.load_rejects(spark, folder).collect()]
    assert _norm(got) == _norm(rows)
    assert sorted(got_rejects, key=str) == sorted(rejects, key=str)
    non_empty = duckdb.sql(
        f"SELECT count(*) FROM '{folder}/landing_lines.parquet' WHERE starts_with(file_name, 'landing/log_data/') "
        "AND trim(line, ' \t\r\n') <> ''"
    ).fetchall()[0][0]
    rejected_lines = len({(f, n) for f, n, *_ in got_rejects})
    assert len(got) + rejected_lines == non_empty


def test_stage_by_paths_fills_columns_by_position(spark, sf001):
    by_paths = loads.stage_logs_by_paths(spark, sf001)
    assert by_paths.columns[0] == "artist_name"
    by_names = loads.stage_logs_by_name(spark, sf001)
    assert _norm(by_paths.collect()) == _norm(by_names.collect())


def test_inferred_types(spark, sf001):
    df = loads.infer_log_json(spark, sf001)
    types = dict(df.dtypes)
    assert types["length"] == "double" and types["registration"] == "double"
    assert types["sessionId"] == "string" and types["userId"] == "string"
    assert types["ts"] == "bigint" and types["status"] == "bigint"
    assert df.columns == sorted(df.columns)


def test_json_files_under_a_prefix_at_any_depth(spark, tmp_path):
    import os

    from encore.sources.files import read_lake_sources

    # Made-up landed files for the test: logs two levels deep, one song object spread over lines.
    logs_dir, songs_dir = tmp_path / "log_data", tmp_path / "song_data"
    os.makedirs(logs_dir / "2018" / "11")
    os.makedirs(songs_dir / "A" / "B" / "C")
    (logs_dir / "2018" / "11" / "2018-11-01-events.json").write_text(
        json.dumps({"userId": "39", "sessionId": 5, "ts": 1541903636796, "length": 200.25}) + "\n"
        + json.dumps({"userId": "", "sessionId": 6, "ts": 1541903636900, "length": None}) + "\n"
    )
    (songs_dir / "A" / "B" / "C" / "TR1.json").write_text(json.dumps({"song_id": "SO1", "year": 0, "duration": 1.5}, indent=2))
    logs, songs = read_lake_sources(spark, str(logs_dir), str(songs_dir))
    assert dict(logs.dtypes) == {"length": "double", "sessionId": "bigint", "ts": "bigint", "userId": "string"}
    assert logs.count() == 2
    assert dict(songs.dtypes)["year"] == "bigint" and songs.count() == 1


def test_landed_hourly_load_counts_match_the_rules(spark, sf001):
    from encore.jobs import warehousing

    counts = {r["table_name"]: r["row_count"] for r in warehousing.landed_hourly_star_load(spark, sf001).collect()}
    rows, rejects = _brute(sf001)
    text_positions = [i for i, (_, kind) in enumerate(STAGING) if kind == "string"]
    fits = [r for r in rows if all(r[i] is None or len(r[i].encode()) <= 256 for i in text_positions)]
    assert counts["staging_events"] == len(fits)
    assert counts["rejected_log_lines"] == len({(f, n) for f, n, *_ in rejects})
    plays = [r for r in fits if r[10] == "NextSong"]
    users = {(r[17], r[2], r[5], r[3], r[7]) for r in plays}
    assert counts["users"] == len(users)
    assert counts["time"] == counts["songplays"] and counts["failed_checks"] == 0
