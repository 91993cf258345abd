"""Load modes, whole jobs and incremental reloads: reruns, failures and idempotence."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from compare import assert_same_bag, duck
from encore.jobs import incremental, star, warehousing
from encore.operators.tables import TableSet, check_written
from encore.plans import incremental as inc
from encore.plans.loads import USERS, erase_users
from encore.session import new_run_dir


def _counts(df):
    return {r["table_name"]: r["row_count"] for r in df.collect()}


def test_append_doubles_and_replace_keeps_one_copy(spark):
    tables = TableSet(spark, new_run_dir(spark, "t-modes"))
    tables.create_if_missing({"users": USERS})
    rows = spark.createDataFrame([(1, "A", "B", "F", "free"), (None, None, None, None, "paid")], USERS)
    tables.append("users", rows)
    tables.append("users", rows)
    assert tables.table("users").count() == 4
    tables.replace("users", rows)
    tables.replace("users", rows)
    assert tables.table("users").count() == 2


def test_failed_replace_keeps_old_rows(spark):
    tables = TableSet(spark, new_run_dir(spark, "t-fail"))
    tables.create_if_missing({"users": USERS})
    first = spark.createDataFrame([(1, "A", "B", "F", "free")], USERS)
    tables.replace("users", first)

    def refuse(_rows):
        raise ValueError("refused")

    with pytest.raises(ValueError):
        tables.replace("users", spark.createDataFrame([(2, "C", "D", "M", "paid")], USERS), validate=refuse)
    assert [tuple(r) for r in tables.table("users").collect()] == [(1, "A", "B", "F", "free")]
    # A load whose computation fails also leaves the old rows.
    broken = spark.range(1).select(F.raise_error(F.lit("boom")).cast("int").alias("u"), *[F.lit("x")] * 3, F.lit("y"))
    with pytest.raises(Exception):
        tables.replace("users", broken)
    assert tables.table("users").count() == 1


def test_insert_by_position_continues_identity(spark):
    from encore.plans.loads import SONGPLAY_IDENTITY

    tables = TableSet(spark, new_run_dir(spark, "t-ident"))
    tables.create_if_missing({"songplay": SONGPLAY_IDENTITY})
    cols = ["start_time", "user_id", "level", "song_id", "artist_id", "session_id", "location", "user_agent"]
    batch = spark.createDataFrame(
        [(dt.datetime(2018, 11, 1, 0, 0, i), "7", "free", f"S{i}", "A", "3", "L", "U") for i in range(5)],
        "a timestamp_ntz, b string, c string, d string, e string, f string, g string, h string",
    )
    tables.insert_by_position("songplay", batch, cols, identity="songplay_id")
    tables.insert_by_position("songplay", batch, cols, identity="songplay_id")
    stored = tables.table("songplay")
    assert sorted(r[0] for r in stored.select("songplay_id").collect()) == list(range(10))
    assert dict(stored.dtypes)["user_id"] == "int"


def test_hourly_runs_grow_as_appends_do(spark, sf0001):
    report = warehousing.repeated_append_runs(spark, sf0001)
    by = {(r["table_name"], r["run"]): r["row_count"] for r in report.collect()}
    for t in ("staging_events", "staging_songs"):
        assert by[(t, 1)] == by[(t, 2)] == by[(t, 3)]
    for t in ("songplays", "users", "songs", "artists"):
        assert by[(t, 2)] == 2 * by[(t, 1)] and by[(t, 3)] == 3 * by[(t, 1)]
    assert by[("time", 2)] == 3 * by[("time", 1)] and by[("time", 3)] == 6 * by[("time", 1)]


def test_hourly_load_counts_match_builders(spark, sf0001):
    counts = _counts(warehousing.hourly_star_load(spark, sf0001))
    con = duck(sf0001)
    plays_ok = con.execute(
        f"SELECT count(*) FROM ({star.FACT_HOURLY_SQL}) WHERE songplay_id IS NOT NULL AND user_id IS NOT NULL"
    ).fetchall()[0][0]
    assert counts["songplays"] == plays_ok == counts["time"]
    assert counts["users"] == con.execute(f"SELECT count(*) FROM ({star.USERS_HOURLY_SQL})").fetchall()[0][0]


def test_warehouse_load_doubles_on_second_run(spark, sf0001):
    from encore.plans.loads import WarehouseLoad
    from encore.sources.tables import read_logs, read_songs

    load = WarehouseLoad(TableSet(spark, new_run_dir(spark, "t-wh")))
    logs, songs = read_logs(spark, sf0001), read_songs(spark, sf0001)
    load.run(logs, songs)
    first = _counts(load.counts())
    load.run(logs, songs)
    second = _counts(load.counts())
    assert second["songplay"] == 2 * first["songplay"]
    assert second["time"] > first["time"]
    keys = [r[0] for r in load.tables.table("songplay").select("songplay_id").collect()]
    assert sorted(keys) == list(range(len(keys)))


def test_lake_rerun_replaces(spark, sf0001):
    rows = {r["table_name"]: (r["first_count"], r["second_count"]) for r in warehousing.lake_overwrite_rerun(spark, sf0001).collect()}
    assert all(a == b for a, b in rows.values())
    assert rows["songplays_table"][0] == star.fact_lake(spark, sf0001).count()


def test_songs_partition_round_trip(spark, sf001):
    back = warehousing.write_songs_partitioned(spark, sf001)
    assert dict(back.dtypes)["year"] == "bigint"
    assert back.filter(F.col("artist_id").isNull()).count() == 0
    assert back.count() == back.select("song_id").distinct().count() == star.songs_lake(spark, sf001).count()


def test_hour_slices_equal_whole_fact_whatever_the_reloads(spark, sf0001):
    assert_same_bag(incremental.hour_slice_reload(spark, sf0001), duck(sf0001), incremental.HOUR_SLICE_RELOAD_SQL)


def test_request_waves_hold_the_nth_request_of_each_hour():
    h = [dt.datetime(2018, 11, 1, i) for i in range(3)]
    waves = inc.request_waves([(1, h[0]), (2, h[1]), (3, h[1]), (4, h[2]), (5, h[0]), (6, h[1])])
    assert waves == [[h[0], h[1], h[2]], [h[1], h[0]], [h[1]]]


def test_later_request_sees_the_changed_source(spark, sf0001):
    from encore.sources.tables import read_logs, read_songs

    logs, songs = read_logs(spark, sf0001), read_songs(spark, sf0001)
    hours = [r[0] for r in duck(sf0001).execute(
        "SELECT DISTINCT date_trunc('hour', make_timestamp((ts // 1000) * 1000000)) AS h FROM log_events "
        "WHERE page = 'NextSong' ORDER BY h LIMIT 3"
    ).fetchall()]
    target = new_run_dir(spark, "t-replay") + "/t"

    def stored():
        return {r["hour_start"]: r["count"] for r in inc.read_hourly_fact(spark, target).groupBy("hour_start").count().collect()}

    assert inc.replay_requests(spark, logs, songs, target, [(i, hours[i % 3]) for i in range(4)]) == 2
    before = stored()
    assert set(before) == set(hours)
    # The first hour loses all its plays in the source; only a request for it changes what is stored.
    emptied = logs.filter(F.col("ts") >= int((hours[0] - dt.datetime(1970, 1, 1)).total_seconds() + 3600) * 1000)
    inc.replay_requests(spark, emptied, songs, target, [(9, hours[1])])
    assert stored() == before
    inc.replay_requests(spark, emptied, songs, target, [(10, hours[0])])
    assert stored() == {hour: before[hour] for hour in hours[1:]}


def test_reset_empties_and_reload_holds_one_load(spark, sf0001):
    rows = warehousing.reset_star_tables(spark, sf0001).collect()
    assert len(rows) == 7
    for r in rows:
        assert r["after_reset"] == 0
        assert r["after_reload"] == r["first_load"]


def test_replace_checks_what_was_written(spark):
    tables = TableSet(spark, new_run_dir(spark, "t-written"))
    tables.create_if_missing({"users": USERS})
    tables.replace("users", spark.createDataFrame([(1, "A", "B", "F", "free"), (1, "A", "B", "F", "free")], USERS))
    assert tables.table("users").count() == 2
    tables.replace("users", spark.createDataFrame([], USERS))
    assert tables.table("users").count() == 0
    stored = tables.table("users")
    check_written(stored, USERS, 0)
    with pytest.raises(ValueError, match="0 rows were written of 3"):
        check_written(stored, USERS, 3)
    with pytest.raises(ValueError, match="written columns"):
        check_written(stored.drop("level"), USERS, 0)


def test_no_stored_file_holds_an_erased_user(spark):
    root = new_run_dir(spark, "t-erase")
    tables = TableSet(spark, root)
    tables.create_if_missing({"users": USERS})
    # Made-up listeners.
    rows = [(1, "A", "B", "F", "free"), (1, "A", "B", "F", "paid"), (2, "C", "D", "M", "free"), (None, None, None, None, "free")]
    tables.replace("users", spark.createDataFrame(rows, USERS))
    gone = spark.createDataFrame([(1,)], "user_id int")
    assert erase_users(tables, gone, {"users": "user_id"}).collect() == [("users", 4, 2, 2)]
    assert erase_users(tables, gone, {"users": "user_id"}).collect() == [("users", 2, 0, 2)]
    assert {row.user_id for row in tables.table("users").collect()} == {2, None}
    stored = spark.read.schema(USERS).option("recursiveFileLookup", "true").parquet(root)
    assert stored.filter("user_id = 1").isEmpty() and stored.count() == 2


def test_hourly_load_stores_its_fact_once(spark, sf0001, monkeypatch):
    from encore.jobs import warehousing
    from encore.plans import loads

    def aside(_):
        raise AssertionError("the fact was stored a second time")

    monkeypatch.setattr(loads, "stored_aside", aside)
    counts = {r.table_name: r.row_count for r in warehousing.hourly_star_load(spark, sf0001).collect()}
    assert counts["songplays"] == counts["time"] > 0


def test_inserted_candidates_are_computed_once(spark, sf0001, monkeypatch):
    from encore.jobs import warehousing

    stored = []
    monkeypatch.setattr(warehousing, "stored_aside", lambda rows: stored.append(rows) or rows, raising=False)
    assert warehousing.insert_by_position(spark, sf0001).count() > 0
    assert len(stored) == 1


def test_erased_users_are_stored_before_tables_are_searched_for_them(spark, monkeypatch):
    from encore.operators.tables import TableSet
    from encore.plans import loads
    from encore.session import new_run_dir

    stored = []
    aside = loads.stored_aside
    monkeypatch.setattr(loads, "stored_aside", lambda rows: stored.append(rows) or aside(rows))
    rows = spark.createDataFrame([(1,), (2,), (2,)], "user_id int")
    tables = TableSet(spark, new_run_dir(spark, "erased-small"))
    tables.create_if_missing({"t": rows.schema})
    tables.append("t", rows)
    report = loads.erase_users(tables, rows.filter("user_id = 2"), {"t": "user_id"}).first()
    assert (len(stored), report.rows_before, report.rows_erased, report.rows_after) == (1, 3, 2, 1)
