"""Column functions on small rows built here, odd values included."""

import datetime as dt
from decimal import Decimal

from encore.functions import clock, ids, numeric, text


def _one(spark, rows, schema, expr):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr.alias("x")).collect()]


def test_truncate_utf8_keeps_whole_characters(spark):
    samples = [
        "a" * 300,
        "é" * 200,            # 2-byte characters: 128 fit
        "a" + "é" * 200,      # the cut falls inside a character
        "夜" * 100,           # 3-byte characters: 85 fit
        "😀" * 70,            # 4-byte characters: 64 fit
        "ab" + "😀" * 70,     # the cut falls after 2 + 4n bytes
        "e\u0301" * 150,     # decomposed letters: a combining mark may be cut off its letter
        "short",
        "",
        None,
    ]
    out = _one(spark, [(s,) for s in samples], "s string", text.truncate_utf8("s"))
    for src, got in zip(samples, out):
        if src is None:
            assert got is None
            continue
        if len(src.encode()) <= 256:
            assert got == src
            continue
        assert src.startswith(got)
        assert len(got.encode()) <= 256
        nxt = src[len(got)]
        assert len(got.encode()) + len(nxt.encode()) > 256
        assert "�" not in got


def test_truncate_is_idempotent(spark):
    df = spark.createDataFrame([("x" + "ü" * 200,)], "s string")
    once = df.select(text.truncate_utf8("s").alias("s"))
    twice = once.select(text.truncate_utf8("s").alias("s"))
    assert once.collect() == twice.collect()


def test_empty_and_blank_as_null(spark):
    samples = ["", "  ", "\t\n", " a ", "a", None, " "]
    empty = _one(spark, [(s,) for s in samples], "s string", text.empty_as_null("s"))
    blank = _one(spark, [(s,) for s in samples], "s string", text.blank_as_null("s"))
    assert empty == [None, "  ", "\t\n", " a ", "a", None, " "]
    assert blank == ["", None, None, " a ", "a", None, " "]


def test_user_id_rules(spark):
    samples = ["39", " 39 ", "", "  ", "39.0", "abc", "null", "1 2", None, "0007", "99999999999"]
    parsed = _one(spark, [(s,) for s in samples], "s string", ids.user_id("s"))
    bad = _one(spark, [(s,) for s in samples], "s string", ids.is_bad_user_id("s"))
    assert parsed == [39, 39, None, None, None, None, None, None, None, 7, None]
    assert bad == [False, False, False, False, True, True, True, True, False, False, True]


def test_round_whole_halves_away_from_zero(spark):
    samples = [2.5, -2.5, 150.4, 150.6, 151.4, 0.49999, None]
    out = _one(spark, [(s,) for s in samples], "d double", numeric.round_whole("d"))
    assert out == [Decimal(3), Decimal(-3), Decimal(150), Decimal(151), Decimal(151), Decimal(0), None]


def test_epoch_conversions_ignore_session_zone(spark):
    rows = [(1541903636796,), (1546214400000,), (-1500,), (None,)]
    before = spark.conf.get("spark.sql.session.timeZone")
    results = []
    for zone in ("UTC", "America/Los_Angeles", "Asia/Kolkata"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        df = spark.createDataFrame(rows, "ts long")
        results.append(df.select(
            clock.start_time("ts"), clock.start_text("ts"), clock.date_text("ts"), clock.millis_time("ts")
        ).collect())
    spark.conf.set("spark.sql.session.timeZone", before)
    assert results[0] == results[1] == results[2]
    first = results[0][0]
    assert first[0] == dt.datetime(2018, 11, 11, 2, 33, 56)
    assert first[1] == "2018-11-11 02:33:56"
    assert first[2] == "2018-11-11"
    assert first[3] == dt.datetime(2018, 11, 11, 2, 33, 56, 796000)
    # div drops the remainder toward zero: -1500 ms is -1 second.
    assert results[0][2][1] == "1969-12-31 23:59:59"
    assert results[0][3] == (None, None, None, None)


def test_calendar_parts_use_iso_week_and_calendar_year(spark):
    df = spark.createDataFrame([(dt.datetime(2018, 12, 31, 0, 0),), (dt.datetime(2018, 11, 11, 2, 33),)], "t timestamp_ntz")
    cal = clock.calendar_columns("t")
    rows = df.select(*[cal[k] for k in ("hour", "day", "week", "month", "year")],
                     clock.weekday_zero("t"), clock.weekday_one("t")).collect()
    assert tuple(rows[0]) == (0, 31, 1, 12, 2018, 1, 2)
    assert tuple(rows[1]) == (2, 11, 45, 11, 2018, 0, 1)


def test_play_key_is_md5_of_session_and_second(spark):
    import hashlib

    df = spark.createDataFrame([(7, dt.datetime(2018, 11, 11, 2, 33, 56)), (None, dt.datetime(2018, 11, 11, 2, 33, 56))],
                               "s int, t timestamp_ntz")
    rows = df.select(ids.play_key_text("s", "t"), ids.play_key("s", "t")).collect()
    assert rows[0][0] == "72018-11-11 02:33:56"
    assert rows[0][1] == hashlib.md5(b"72018-11-11 02:33:56").hexdigest()
    assert rows[1][0] is None and rows[1][1] is None


def test_any_over_width_ignores_nulls(spark):
    df = spark.createDataFrame([("a" * 257, None), (None, None), ("é" * 128, "x")], "a string, b string")
    assert [r[0] for r in df.select(text.any_over_width(["a", "b"])).collect()] == [True, False, False]
