"""Loads from SQL texts, and daily runs into one lasting star."""

import datetime as dt
import json

import pytest

from compare import assert_same_bag, duck
from encore.jobs import lasting
from encore.sources.tables import LOG_KEYS

PATHS = [f"$['{key}']" for key in LOG_KEYS]


def test_texts_give_the_stated_counts(spark, sf0001):
    assert_same_bag(lasting.sql_text_loads(spark, sf0001), duck(sf0001), lasting.SQL_TEXT_LOADS_SQL)


def _lines(spark, day, events):
    # Made-up log lines for the test; the last one is cut off.
    rows = [json.dumps({"page": "NextSong", "level": "free", "sessionId": 1, "userId": "7", "ts": 1_541_030_400_000} | e) for e in events]
    return spark.createDataFrame(
        [(f"landing/log_data/{day}.json", n, line) for n, line in enumerate([*rows, '{"page": '], start=1)],
        "file_name string, line_no long, line string",
    )
