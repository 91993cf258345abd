"""The toxicity network on made-up insults among random words, with held-out documents."""

import random

from encore.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity

COLUMNS = "doc_id long, text string, lang string, score string"


def _rows(count, first=0):
    pick = random.Random(first)
    rows = []
    for at in range(first, first + count):
        lang = pick.choice(["aa", "bb"])
        words = [f"{lang}{pick.randrange(3000)}" for _ in range(pick.randrange(5, 80))]
        toxic = at % 4 == 0
        if toxic:
            words.insert(pick.randrange(len(words)), {"aa": "Zorkon!", "bb": "vexil" + pick.choice("abcdef")}[lang])
        rows.append((at, " ".join(words), lang, "x", int(toxic)))
    return rows


def test_held_out_documents(spark):
    rows = _rows(400) + [(900, None, None, None, 0), (901, "", "aa", None, None)]
    docs = spark.createDataFrame([row[:4] for row in rows], COLUMNS)
    labels = spark.createDataFrame([(row[0], row[4]) for row in rows], "doc_id long, toxic int")
    model = fit_toxicity(docs, labels, steps=4000)
    fresh = _rows(300, 5000) + [(1, None, "aa", None, 0), (2, "", None, None, 0), (2, "zorkon " * 40_000, "cc", None, 1)]
    scored = score_toxicity(spark.createDataFrame([row[:4] for row in fresh], COLUMNS), model).collect()
    assert len(scored) == len(fresh) and all(0 <= row.score <= 1 for row in scored)
    right = sum(row.toxic == bool(label[4]) for row, label in zip(scored, fresh))
    assert right >= 0.95 * len(fresh)
    kept = drop_toxic(spark.createDataFrame([row[:4] for row in fresh[:100]], COLUMNS), model)
    assert kept.columns == ["doc_id", "text", "lang", "score"]
    assert 70 <= kept.count() <= 80
    nameless = spark.createDataFrame([(None, *row[1:4]) for row in fresh[:100]], COLUMNS)
    assert sorted(row.text for row in drop_toxic(nameless, model).collect()) == sorted(row.text for row in kept.collect())


def test_without_labels_or_documents(spark):
    docs = spark.createDataFrame([(1, "a b", "aa", None)], COLUMNS)
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert score_toxicity(docs, fit_toxicity(docs, labels)).count() == 1
    assert score_toxicity(docs.limit(0), fit_toxicity(docs.limit(0), labels)).count() == 0
