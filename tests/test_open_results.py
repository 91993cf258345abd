"""Jobs whose exact output is open (generated ids, any one record per key) checked by their laws."""

import json

import duckdb

from compare import assert_same_bag, duck, rows_of_sql, rows_of_spark
from encore.jobs import audits, columns, loads, star


def test_fact_lake_rows_and_ids(spark, sf001):
    fact = star.fact_lake(spark, sf001)
    sql = """
    SELECT strftime(make_timestamp((ts // 1000) * 1000000), '%Y-%m-%d %H:%M:%S') AS start_time, userId AS user_id,
           level, s.song_id, s.artist_id, CAST(sessionId AS BIGINT) AS session_id, location, userAgent AS user_agent
    FROM (SELECT * FROM log_events WHERE page = 'NextSong') e
    LEFT JOIN song_catalogue s ON e.song = s.title AND e.artist = s.artist_name AND e.length = s.duration
    """
    assert_same_bag(fact.drop("songplay_id"), duck(sf001), sql)
    assert fact.select("songplay_id").distinct().count() == fact.count()
    assert dict(fact.dtypes)["session_id"] == "bigint"


def test_songs_and_artists_lake_take_whole_records(spark, sf001):
    con = duck(sf001)
    songs = rows_of_spark(star.songs_lake(spark, sf001))
    records = set(rows_of_sql(con, "SELECT song_id, title, artist_id, year, duration FROM song_catalogue"))
    assert all(r in records for r in songs)
    assert len(songs) == len({r[0] for r in songs}) == con.execute(
        "SELECT count(DISTINCT song_id) FROM song_catalogue").fetchall()[0][0]
    artists = rows_of_spark(star.artists_lake(spark, sf001))
    arecords = set(rows_of_sql(con, "SELECT artist_id, artist_name, artist_location, artist_latitude, "
                                    "artist_longitude FROM song_catalogue"))
    assert all(r in arecords for r in artists)
    assert len(artists) == len({r[0] for r in artists})


def test_unique_row_ids_keep_every_row(spark, sf001):
    out = columns.unique_row_ids(spark, sf001)
    assert out.select("row_id").distinct().count() == out.count()
    assert_same_bag(out.drop("row_id"), duck(sf001),
                    "SELECT userId, sessionId, ts, page, song, log_file FROM log_events")


def test_identity_keys_continue_after_the_first_append(spark, sf001):
    out = columns.identity_keys(spark, sf001).collect()
    con = duck(sf001)
    months = dict(con.execute(
        "SELECT m, count(*) FROM (SELECT DISTINCT userId, sessionId, ts, "
        "strftime(make_timestamp((ts // 1000) * 1000000), '%Y-%m') AS m FROM log_events) GROUP BY m"
    ).fetchall())
    n, m = months["2018-11"], months["2018-12"]
    keys = sorted(r["row_key"] for r in out)
    assert keys == list(range(n + m))
    import datetime as dt

    for r in out:
        month = (dt.datetime(1970, 1, 1) + dt.timedelta(seconds=r["ts"] // 1000)).strftime("%Y-%m")
        assert (r["row_key"] < n) == (month == "2018-11")


def test_table_profile_counts(spark, sf001):
    prof = {(r["table_name"], r["column_name"]): r for r in audits.table_profile(spark, sf001).collect()}
    con = duck(sf001)
    for table in ("log_events", "song_catalogue"):
        cols = [c[0] for c in con.execute(f"DESCRIBE {table}").fetchall()]
        total = con.execute(f"SELECT count(*) FROM {table}").fetchall()[0][0]
        for i, c in enumerate(cols):
            nulls = con.execute(f'SELECT count(*) FROM {table} WHERE "{c}" IS NULL').fetchall()[0][0]
            r = prof[(table, c)]
            assert (r["position"], r["row_count"], r["null_count"]) == (i + 1, total, nulls)
    assert prof[("log_events", "ts")]["data_type"] == "bigint"


def _utf8_cut(s, width=256):
    raw = s.encode()
    if len(raw) <= width:
        return s
    return raw[:width].decode("utf-8", errors="ignore")


def test_song_staging_matches_plain_python(spark, sf001):
    rows = duckdb.sql(
        f"SELECT file_name, line_no, line FROM '{sf001}/landing_lines.parquet' "
        "WHERE starts_with(file_name, 'landing/song_data/') ORDER BY file_name, line_no"
    ).fetchall()
    files = {}
    for f, _, line in rows:
        files.setdefault(f, []).append(line)
    cols = [("song_id", "s"), ("num_songs", "i"), ("title", "s"), ("artist_name", "s"), ("artist_latitude", "d"),
            ("year", "i"), ("duration", "d"), ("artist_id", "s"), ("artist_longitude", "d"), ("artist_location", "s")]
    want = []
    for lines in files.values():
        try:
            obj = json.loads("\n".join(lines))
        except ValueError:
            continue
        if not isinstance(obj, dict):
            continue
        lower = {}
        for k, v in obj.items():
            lower.setdefault(k.lower(), v)
        row, ok = [], True
        for name, kind in cols:
            v = lower.get(name.lower())
            if v is None:
                row.append(None)
            elif kind == "s":
                t = v if isinstance(v, str) else json.dumps(v)
                t = None if t == "" or (t.strip(" \t\n\r\x0b\x0c") == "") else _utf8_cut(t)
                row.append(t)
            elif kind == "i":
                t = str(v) if not isinstance(v, str) else v
                if t.lstrip("-").isdigit():
                    row.append(int(t))
                else:
                    ok = False
            else:
                try:
                    row.append(float(v))
                except (TypeError, ValueError):
                    ok = False
        if ok:
            want.append(tuple(round(x, 6) if isinstance(x, float) else x for x in row))
    got = [tuple(round(x, 6) if isinstance(x, float) else x for x in r) for r in loads.stage_songs_cleaned(spark, sf001).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)
