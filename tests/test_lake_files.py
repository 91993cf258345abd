"""The lake load from JSON files: broken text left out, missing keys NULL, failed runs without effect."""

import json

import pytest

from encore.jobs import warehousing
from encore.sources.files import read_lake_sources


def _land(path):
    # Made-up log and song files for the test, some of them broken or odd.
    plays = [{"page": "NextSong", "ts": 1541030400000 + n * 1000, "userId": str(n % 3), "song": f"S{n % 4}", "artist": "A",
              "length": 100.5 + n % 4, "sessionId": n, "level": "free"} for n in range(8)]
    lines = [*map(json.dumps, plays), json.dumps({"page": "Home", "extra": 1}), '{"page": "NextSong", "ts": 15', "", "7", '"NextSong"']
    songs = [{"song_id": f"SO{n}", "title": f"S{n}", "artist_id": "" if n == 2 else f"AR{n % 2}", "artist_name": "A", "year": 0,
              "duration": 100.5 + n} for n in range(3)]
    for n, text in enumerate([*(json.dumps(song, indent=n) for n, song in enumerate(songs)), '{"song_id": "SO9"']):
        (path / "song_data" / str(n)).mkdir(parents=True)
        (path / "song_data" / str(n) / "song.json").write_text(text)
    (path / "log_data" / "2018").mkdir(parents=True)
    (path / "log_data" / "2018" / "events.json").write_text("\n".join(lines))


def test_load_from_files(spark, tmp_path):
    _land(tmp_path)
    expected = {"song_table": 3, "artist_table": 3, "users_table": 3, "time_table": 8, "songplays_table": 8}
    for _ in range(2):
        counts = warehousing.lake_load_from_files(spark, str(tmp_path), str(tmp_path / "lake"))
        assert {row.table_name: row.row_count for row in counts.collect()} == expected
    assert {r[0] for r in spark.sql("SELECT artist_id FROM song_table").collect()} == {"", "AR0", "AR1"}
    assert spark.sql("SELECT count(song_id) FROM songplays_table").first()[0] == 6


def test_song_files_are_read_without_a_list_of_all_files(spark, tmp_path):
    _land(tmp_path)
    # Made up for the test: a file that begins with a byte order mark.
    (tmp_path / "song_data" / "marked.json").write_text('\ufeff{"song_id":\n "SO7", "title": "ü\\n"}', encoding="utf-8")
    _, songs = read_lake_sources(spark, f"{tmp_path}/log_data", f"{tmp_path}/song_data")
    assert dict(songs.dtypes) == {
        "artist_id": "string", "artist_name": "string", "duration": "double", "song_id": "string", "title": "string", "year": "bigint"}
    assert sorted(map(tuple, songs.select("song_id", "title").collect())) == [("SO0", "S0"), ("SO1", "S1"), ("SO2", "S2"), ("SO7", "ü\n")]
    # A read of JSON files would list them here, and send that list along with each one.
    assert songs.inputFiles() == []
