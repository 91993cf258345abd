"""Physical plans: no Python evaluation, no cartesian products, filters and columns pushed to the scan."""

import contextlib
import io
import re

import pytest

from encore.jobs import analytics, audits, columns, star


def _plan(df):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


JOBS = {
    "fact_hourly": star.fact_hourly,
    "fact_lake": star.fact_lake,
    "time_lake": star.time_lake,
    "match_exact": star.match_exact,
    "top_songs_by_plays": analytics.top_songs_by_plays,
    "catalogue_match_rate": analytics.catalogue_match_rate,
    "session_gap_windows": analytics.session_gap_windows,
    "users_level_history": analytics.users_level_history,
    "free_to_paid_conversions": analytics.free_to_paid_conversions,
    "daily_active_users": analytics.daily_active_users,
    "dedup_by_key": audits.dedup_by_key,
    "truncate_text_bytes": columns.truncate_text_bytes,
}


@pytest.mark.parametrize("name", sorted(JOBS))
def test_plan_stays_in_the_jvm(spark, sf0001, name):
    plan = _plan(JOBS[name](spark, sf0001))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, f"{name} plans {bad}"


def test_play_filter_and_columns_reach_the_scan(spark, sf0001):
    plan = _plan(star.match_exact(spark, sf0001))
    assert "PushedFilters: [IsNotNull(page), EqualTo(page,NextSong)" in plan
    assert "ReadSchema: struct<artist:string,length:double,page:string,sessionId:int,song:string,ts:bigint,userId:string>" in plan


def test_hour_slice_range_reaches_the_scan(spark, sf0001):
    import datetime as dt

    from encore.plans.incremental import hour_rows
    from encore.sources.tables import read_logs, read_songs

    rows = hour_rows(spark, read_logs(spark, sf0001), read_songs(spark, sf0001), [dt.datetime(2018, 11, 5, 3)])
    plan = _plan(rows)
    assert "GreaterThanOrEqual(ts,1541386800000)" in plan and "LessThan(ts,1541390400000)" in plan


def test_song_pairs_are_counted_where_they_are_made(spark, sf0001, monkeypatch):
    from encore.jobs import catalogue
    from encore.plans import together

    monkeypatch.setattr(together, "_PAIRS_OF_TASK", 100)
    plan = _plan(catalogue.songs_played_together(spark, sf0001))
    assert "hashpartitioning(item#" in plan
    assert not re.search(r"hashpartitioning\(item#\w+, other#", plan)


@pytest.mark.parametrize("name", ["session_summary", "session_gap_windows", "peak_concurrent_plays"])
def test_repeated_events_are_found_without_shuffling_whole_rows(spark, sf0001, name):
    from encore.jobs import catalogue

    job = getattr(analytics, name, None) or getattr(catalogue, name)
    assert not re.search(r"hashpartitioning\([^)]*userAgent#", _plan(job(spark, sf0001)))
