"""Property tests: text cleaning and byte truncation against plain Python on generated strings."""

import os

from hypothesis import given, settings
from hypothesis import strategies as st

from encore.functions import text
from encore.operators.tables import TableSet
from encore.plans.loads import USERS
from encore.session import new_run_dir

# Characters of every UTF-8 width, combining marks and the whitespace the cleaning rules name.
ALPHABET = st.sampled_from(list("aZ 9") + ["é", "ß", "夜", "바", "😀", "𝄞", "́", "\t", "\n", "\r", "\x0b", "\x0c"])
TEXTS = st.one_of(st.none(), st.text(alphabet=ALPHABET, max_size=120), st.text(alphabet=ALPHABET, min_size=60, max_size=300))


def _cut(s, width=256):
    raw = s.encode()
    return s if len(raw) <= width else raw[:width].decode("utf-8", errors="ignore")


def _blank(s):
    return None if s is not None and s != "" and all(c in " \t\n\r\x0b\x0c" for c in s) else s


@settings(max_examples=5, deadline=None)
@given(st.lists(TEXTS, min_size=1, max_size=40))
def test_cleaning_matches_plain_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    rows = df.select(
        text.truncate_utf8("s"), text.blank_as_null("s"), text.empty_as_null("s"), text.clean_catalogue_text("s")
    ).collect()
    for v, (cut, blank, empty, cleaned) in zip(values, rows):
        assert cut == (None if v is None else _cut(v))
        assert blank == _blank(v)
        assert empty == (None if v == "" else v)
        expected = None if v is None or v == "" or _blank(v) is None else _cut(v)
        assert cleaned == expected


def test_replace_keeps_the_previous_version_on_storage(spark):
    root = new_run_dir(spark, "t-versions")
    tables = TableSet(spark, root)
    tables.create_if_missing({"users": USERS})
    tables.replace("users", spark.createDataFrame([(1, "A", "B", "F", "free")], USERS))
    tables.replace("users", spark.createDataFrame([(2, "C", "D", "M", "paid")], USERS))
    assert [r["user_id"] for r in tables.table("users").collect()] == [2]
    local = root.replace("file:", "")
    versions = [d for d in os.listdir(local) if d.startswith("users-")]
    assert len(versions) == 2
