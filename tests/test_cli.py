"""The command-line runner lists and runs jobs."""

from encore.__main__ import jobs, main


def test_lists_every_job_with_a_description(capsys):
    table = jobs()
    assert {"fact_hourly", "top_songs_by_plays", "hourly_star_load", "hour_slice_reload"} <= set(table)
    assert main(["list"]) == 0
    lines = capsys.readouterr().out.strip().splitlines()
    assert len(lines) == len(table)
    assert all(len(line.split(None, 1)) == 2 for line in lines)


def test_runs_a_job_to_parquet(spark, sf0001, tmp_path):
    out = str(tmp_path / "counts")
    assert main(["run", "count_rows", sf0001, "--output", out]) == 0
    assert {r["table_name"] for r in spark.read.parquet(out).collect()} == {"log_events", "song_catalogue"}
