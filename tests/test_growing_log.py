"""Figures kept up to date from new files alone, and days that load at the same time."""

from compare import assert_same_bag, duck
from encore.jobs import lasting, star
from encore.plans.arrivals import profile_arrivals


def test_days_loading_at_the_same_time(spark, odd, tmp_path):
    for _ in range(2):  # the second run finds every day loaded
        fact = lasting.parallel_day_loads(spark, odd, str(tmp_path))
        assert_same_bag(fact.drop("songplay_id"), duck(odd), lasting.PARALLEL_DAY_LOADS_SQL)
        keys = [r[0] for r in fact.select("songplay_id").collect()]
        assert len(set(keys)) == len(keys) and min(keys) >= 0
