"""Streaming loads over files written by the test in several arrivals, with restarts."""

import json
import os
import tempfile

from encore.streaming import log_stream

BASE_TS = 1_541_030_400_000  # 2018-11-01 00:00:00 UTC


def _write_file(root, log_file, rows):
    # Made-up log events for the test, one JSON object per line.
    folder = os.path.join(root, f"log_file={log_file.replace('/', '%2F')}")
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, "part-0.json"), "w") as f:
        for r in rows:
            f.write(json.dumps(r) + "\n")


def _event(i, ts, page="NextSong", song="Alpha", artist="Ann", length=200.25, user="7", session=3):
    return {"artist": artist, "auth": "Logged In", "firstName": "F", "gender": "F", "itemInSession": i,
            "lastName": "L", "length": length, "level": "free", "location": "Oslo", "method": "PUT",
            "page": page, "registration": 1.5e12, "sessionId": session, "song": song, "status": 200, "ts": ts,
            "userAgent": "ua", "userId": user}


def test_each_file_loads_once_across_restarts(spark):
    root = tempfile.mkdtemp(prefix="stream-test-")
    source, target, checkpoint = f"{root}/landing", f"{root}/out", f"{root}/ck"
    songs = spark.createDataFrame(
        [("SO1", "Alpha", "AR1", "Ann", 200.4)], "song_id string, title string, artist_id string, artist_name string, duration double"
    )
    _write_file(source, "log_data/2018/11/2018-11-01-events-000.json",
                [_event(0, BASE_TS + 1000), _event(1, BASE_TS + 2000, song="Missing"), _event(2, BASE_TS, page="Home")])
    log_stream.load_new_log_files(spark, source, songs, target, checkpoint, max_files_per_trigger=1)
    first = spark.read.parquet(target).count()
    # A restart with nothing new loads nothing.
    log_stream.load_new_log_files(spark, source, songs, target, checkpoint, max_files_per_trigger=1)
    assert spark.read.parquet(target).count() == first == 2
    # A later file, holding a row from an earlier day, loads once.
    _write_file(source, "log_data/2018/11/2018-11-03-events-000.json",
                [_event(3, BASE_TS - 86_400_000, user=" 8 "), _event(4, BASE_TS + 5000, user="abc")])
    log_stream.load_new_log_files(spark, source, songs, target, checkpoint, max_files_per_trigger=1)
    rows = spark.read.parquet(target).collect()
    assert len(rows) == 3
    by_user = {(r["user_id"], r["log_file"]): r for r in rows}
    assert by_user[(8, "log_data/2018/11/2018-11-03-events-000.json")]["song_id"] == "SO1"
    missing = [r for r in rows if r["song_id"] is None]
    assert len(missing) == 1


def test_hourly_counts_emit_each_window_once(spark):
    root = tempfile.mkdtemp(prefix="stream-hourly-")
    source, target, checkpoint = f"{root}/landing", f"{root}/out", f"{root}/ck"
    hour = 3_600_000
    day = 24 * hour
    files = [
        [_event(0, BASE_TS + 10), _event(1, BASE_TS + 20), _event(2, BASE_TS + hour + 5)],
        [_event(3, BASE_TS + 6 * day), _event(4, BASE_TS + 30, page="Home")],
        # The first row is six days behind the newest event, beyond the four-day watermark.
        [_event(5, BASE_TS + 2 * hour), _event(6, BASE_TS + 6 * day + 1)],
    ]
    for i, rows in enumerate(files[:2]):
        _write_file(source, f"log_data/2018/11/2018-11-0{i + 1}-events-000.json", rows)
    log_stream.count_plays_per_hour(spark, source, target, checkpoint, max_files_per_trigger=1)
    _write_file(source, "log_data/2018/11/2018-11-07-events-000.json", files[2])
    log_stream.count_plays_per_hour(spark, source, target, checkpoint, max_files_per_trigger=1)
    got = sorted((r["window_start"].isoformat(), r["plays"]) for r in log_stream.final_hourly_counts(spark, target, checkpoint).collect())
    starts = [w for w, _ in got]
    assert len(starts) == len(set(starts))
    assert ("2018-11-01T00:00:00", 2) in got
    assert ("2018-11-01T01:00:00", 1) in got
    assert ("2018-11-07T00:00:00", 2) in got
    assert "2018-11-01T02:00:00" not in starts
