"""Operators against brute-force versions on rows built here, hot keys and ties included."""

import random
from collections import defaultdict

from compare import duck
from pyspark.sql import functions as F

from encore.jobs import analytics
from encore.operators import dedup, graph, keys, ranking, sequences
from encore.plans import sessions
from encore.session import new_run_dir


def _random_events(seed=3, users=6, n=900):
    rnd = random.Random(seed)
    rows = []
    for _ in range(n):
        # User 1 is hot: about half of all events.
        user = 1 if rnd.random() < 0.5 else rnd.randint(2, users)
        ts = 1_541_000_000_000 + rnd.randint(0, 20) * 3_600_000 + rnd.choice([0, 1, 5, 60, 1_799_999, 1_800_000, 1_800_001]) * rnd.randint(0, 3)
        rows.append((user, ts, rnd.choice(["free", "paid"])))
    return rows


def _brute_sessions(rows, gap):
    by_user = defaultdict(list)
    for u, ts, _ in rows:
        by_user[u].append(ts)
    out = set()
    for u, tss in by_user.items():
        tss.sort()
        start = prev = None
        for ts in tss:
            if prev is None or ts - prev > gap:
                start = ts
            out.add((u, ts, start))
            prev = ts
    return out


def test_mark_segments_matches_brute_force_across_buckets(spark):
    rows = _random_events()
    df = spark.createDataFrame(rows, "user long, ts long, level string").repartition(5)
    for bucket in (600_000, 3_600_000, 86_400_000):
        marked = sequences.mark_segments(
            df.select("user", "ts").distinct(), "user", ["ts"], [],
            lambda prev, cur: (cur["ts"] - prev["ts"]) > 1_800_000, bucket_ms=bucket, start_name="s",
        )
        got = {(r["user"], r["ts"], r["s"]["ts"]) for r in marked.collect()}
        assert got == _brute_sessions(rows, 1_800_000)


def test_connected_components_match_union_find(spark):
    rnd = random.Random(5)
    members = [(rnd.randint(1, 40), rnd.randint(1, 60)) for _ in range(120)]
    df = spark.createDataFrame(members, "g long, m long")
    nodes = df.select(df.m.alias("node")).distinct()
    comps = {r["node"]: r["component"] for r in graph.connected_components(nodes, graph.star_edges(df, "g", "m")).collect()}
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    groups = defaultdict(list)
    for g, m in members:
        groups[g].append(m)
        find(m)
    for ms in groups.values():
        for m in ms[1:]:
            a, b = find(ms[0]), find(m)
            if a != b:
                parent[max(a, b)] = min(a, b)
    smallest = defaultdict(lambda: 10**9)
    for m in parent:
        smallest[find(m)] = min(smallest[find(m)], m)
    assert comps == {m: smallest[find(m)] for m in parent}


def test_identity_numbering_is_dense_whatever_the_partitioning(spark):
    df = spark.range(0, 1000).selectExpr("id * 7 AS v").repartition(13)
    numbered = keys.with_identity(df, "k", start=5)
    ks = sorted(r["k"] for r in numbered.collect())
    assert ks == list(range(5, 1005))
    assert numbered.select("v").distinct().count() == 1000


def test_stored_rows_are_numbered_without_storing_them_again(spark, tmp_path, monkeypatch):
    spark.range(100).repartition(7).write.parquet(str(tmp_path / "rows"))
    stored = spark.read.parquet(str(tmp_path / "rows"))
    ordered = spark.range(0, 900, 3).orderBy(F.desc("id"))

    def stored_again(*_, **__):
        raise AssertionError("rows were stored again")

    # A checkpoint would hold the rows without compression.
    monkeypatch.setattr(type(stored), "checkpoint", stored_again)
    assert [r["id"] for r in keys.with_identity(ordered, "k").orderBy("k").collect()] == list(range(897, -1, -3))
    monkeypatch.setattr(keys, "new_run_dir", stored_again)
    numbered = keys.with_identity(stored.select(F.col("id").alias("v")), "k", start=3, stored=True).collect()
    assert sorted(r["k"] for r in numbered) == list(range(3, 103)) and {r["v"] for r in numbered} == set(range(100))


def test_unique_ids_distinct_for_repeated_rows(spark):
    df = spark.createDataFrame([(1,)] * 50, "a int").repartition(4)
    ids = [r["rid"] for r in keys.unique_ids(df, "rid").collect()]
    assert len(set(ids)) == 50


def test_top_k_keeps_ties_at_the_boundary(spark):
    values = [("a", 9), ("b", 9), ("c", 7), ("d", 7), ("e", 7), ("f", 5), ("g", 1), ("h", None)]
    df = spark.createDataFrame(values, "k string, v long").repartition(3)
    got = {(r["k"], r["rank"]) for r in ranking.top_k_with_ties(df, "v", 3).collect()}
    assert got == {("a", 1), ("b", 1), ("c", 3), ("d", 3), ("e", 3)}


def test_first_by_order_is_repeatable_and_idempotent(spark):
    rows = [(1, "b", 2.0), (1, "a", 3.0), (1, None, 1.0), (2, "z", 1.0), (2, "z", 0.5)]
    df = spark.createDataFrame(rows, "key int, name string, x double")
    out1 = dedup.first_by_order(df.repartition(3), ["key"], ["name", "x"]).collect()
    out2 = dedup.first_by_order(df.repartition(1), ["key"], ["name", "x"]).collect()
    assert sorted(out1) == sorted(out2)
    assert sorted(tuple(r) for r in out1) == [(1, None, 1.0), (2, "z", 0.5)]
    again = dedup.first_by_order(spark.createDataFrame(out1, df.schema), ["key"], ["name", "x"]).collect()
    assert sorted(again) == sorted(out1)


def test_identity_stitching_matches_union_find(spark, sf001):
    got = {r["user_id"]: (r["group_id"], r["group_size"]) for r in analytics.identity_stitching(spark, sf001).collect()}
    con = duck(sf001)
    pairs = con.execute(
        "SELECT DISTINCT sessionId, CAST(trim(userId, ' ') AS INTEGER) FROM log_events "
        "WHERE regexp_full_match(trim(userId, ' '), '[0-9]+') AND sessionId IS NOT NULL"
    ).fetchall()
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_session = defaultdict(list)
    for s, u in pairs:
        by_session[s].append(u)
        find(u)
    for us in by_session.values():
        for u in us[1:]:
            a, b = find(us[0]), find(u)
            if a != b:
                parent[max(a, b)] = min(a, b)
    comp = defaultdict(list)
    for u in parent:
        comp[find(u)].append(u)
    want = {u: (min(c), len(c)) for c in comp.values() for u in c}
    assert got == want


def test_approx_daily_listeners_within_five_percent(spark, sf001):
    got = {r["event_date"]: r["listeners"] for r in analytics.approx_daily_listeners(spark, sf001).collect()}
    exact = dict(duck(sf001).execute(
        "SELECT CAST(make_timestamp((ts // 1000) * 1000000) AS DATE), count(DISTINCT CASE WHEN "
        "regexp_full_match(trim(userId, ' '), '[0-9]+') THEN CAST(trim(userId, ' ') AS INTEGER) END) "
        "FROM log_events WHERE page = 'NextSong' GROUP BY 1"
    ).fetchall())
    assert set(got) == set(exact)
    for d, n in exact.items():
        assert abs(got[d] - n) <= 0.05 * n


def test_session_length_quantiles_within_rank_error(spark, sf001):
    import math

    got = {r["level"]: r for r in sessions.session_length_quantiles(
        spark.read.parquet(f"{sf001}/log_events.parquet")).collect()}
    rows = duck(sf001).execute(
        "SELECT level, value FROM (SELECT userId, sessionId, count(*) AS value, "
        "arg_min(level, (ts, level)) AS level FROM log_events WHERE page = 'NextSong' AND sessionId IS NOT NULL "
        "AND userId IS NOT NULL AND userId <> '' GROUP BY 1, 2)"
    ).fetchall()
    by_level = defaultdict(list)
    for level, v in rows:
        by_level[level].append(v)
    assert set(got) == set(by_level)
    for level, values in by_level.items():
        values.sort()
        n = len(values)
        assert got[level]["sessions"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            exact_rank = math.ceil(q * n)
            v = got[level][col]
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks, f"{col} is not a session value"
            assert min(abs(r - exact_rank) for r in ranks) <= max(1, 0.01 * n)


def test_gap_sessions_match_brute_force_with_small_buckets(spark):
    rows = _random_events(seed=21, n=1500)
    # Made-up log rows for the test; every third event is a play, session numbers cycle.
    logs = spark.createDataFrame(
        [(str(u), ts, "NextSong" if i % 3 == 0 else "Home", i % 4 if i % 5 else None, i)
         for i, (u, ts, _) in enumerate(rows)],
        "userId string, ts long, page string, sessionId int, itemInSession int",
    ).repartition(4)
    want = defaultdict(lambda: [None, 0, 0, 0, set()])
    by_user = defaultdict(list)
    for i, (u, ts, _) in enumerate(rows):
        by_user[u].append((ts, "NextSong" if i % 3 == 0 else "Home", i % 4 if i % 5 else None))
    for u, evs in by_user.items():
        evs.sort(key=lambda e: e[0])
        start = prev = None
        for ts, page, sid in evs:
            if prev is None or ts - prev > 1_800_000:
                start = ts
            w = want[(u, start)]
            w[0] = ts
            w[1] += 1
            w[2] += page == "NextSong"
            if sid is not None:
                w[4].add(sid)
            prev = ts
    import datetime as dt

    epoch = dt.datetime(1970, 1, 1)
    expected = sorted(
        (u, epoch + dt.timedelta(milliseconds=s), epoch + dt.timedelta(milliseconds=w[0]), w[1], w[2], len(w[4]))
        for (u, s), w in want.items()
    )
    for bucket in (600_000, 3_600_000):
        got = sorted(tuple(r) for r in sessions.gap_sessions(logs, bucket_ms=bucket).collect())
        assert got == expected


def test_distinct_parts_tells_rows_apart_by_every_column(spark):
    from encore.operators.dedup import distinct_parts

    rows = [(1, "a", None), (1, None, "a"), (1, "a", None), (1, None, None), (2, None, None)]
    df = spark.createDataFrame(rows, "n int, x string, y string")
    assert sorted(r.n for r in distinct_parts(df, ["n"]).collect()) == [1, 1, 1, 2]
