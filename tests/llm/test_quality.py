"""The n-gram model sums to one and separates noise from trusted text."""

import random

import numpy as np
import pytest

from encore.llm.grams import Values, grams
from encore.llm.quality import _ORDER, _SYMBOLS, _TAG, _weight_key, judge_quality, kneser_ney

COLUMNS = "doc_id long, text string, lang string, kept int"


def _prose(pick, words):
    return " ".join(pick.choice(["ka", "lo", "mi"]) + pick.choice(["tur", "na", ""]) for _ in range(words))


def test_probabilities_sum_to_one(spark):
    pick = random.Random(1)
    codes, counts = np.unique(grams([_prose(pick, 200).encode() for _ in range(5)], _ORDER)[0], return_counts=True)
    rows = spark.createDataFrame([(int(k), int(n)) for k, n in zip(codes, counts)], "key long, n long")
    from encore.session import ensure_checkpoint_dir
    ensure_checkpoint_dir(spark)
    found = kneser_ney(rows).toPandas()
    values = Values(found.key.to_numpy(), found.value.to_numpy())
    for context in (b" ka", b"kat", b"zzz", b"\0\0k"):
        known = np.array([int.from_bytes(context + bytes([b]), "big") for b in range(256)])
        chance = np.full(256, 1 / _SYMBOLS)
        for order in range(1, _ORDER + 1):
            code = known & ((1 << 8 * order) - 1)
            chance = values.of(code + (order << _TAG)) + chance * values.of((code >> 8) + (_weight_key(order) << _TAG), 1.0)
        assert 0.98 < chance.sum() <= 1


def test_noise_is_rejected(spark):
    pick = random.Random(2)
    rows = [(at, _prose(pick, pick.randrange(30, 200)), pick.choice(["aa", None]), 1) for at in range(300)]
    noise = [(1000 + at, "".join(pick.choice("!#%&xyzq ") for _ in range(200)), "aa", 0) for at in range(20)]
    odd = [(2000, None, None, 0), (None, _prose(pick, 50), "aa", 0), (7, rows[7][1], "aa", 1), (2001, _prose(pick, 60_000), "bb", 0)]
    docs = spark.createDataFrame(rows + noise + odd, COLUMNS)
    found = judge_quality(docs, docs.filter("doc_id < 200")).collect()
    assert len(found) == len(rows + noise + odd)
    assert not any(r.kept for r in found if 1000 <= (r.doc_id or 0) < 1100)
    assert np.mean([r.kept for r in found if r.doc_id is not None and r.doc_id < 300]) > 0.9


def test_nothing_trusted(spark):
    docs = spark.createDataFrame([(1, "a", None, 0)], COLUMNS)
    assert judge_quality(docs, docs.limit(0)).collect()[0].kept
    assert judge_quality(docs.limit(0), docs.limit(0)).count() == 0
