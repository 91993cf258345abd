"""Language by compression, on made-up languages with held-out texts."""

import random

from encore.llm.languages import detect_languages, language_dictionaries

SYLLABLES = {"aa": ["ka", "lo", "mi", "tur"], "bb": ["sch", "ei", "pf", "an"], "cc": ["ñu", "que", "dos", "ía"]}


def _text(pick, lang, words):
    return " ".join("".join(pick.choice(SYLLABLES[lang]) for _ in range(pick.randrange(1, 4))) for _ in range(words))


def test_held_out_texts(spark):
    pick = random.Random(1)
    rows = [(at, _text(pick, lang, pick.randrange(5, 200)), lang) for at in range(300) for lang in [pick.choice(list(SYLLABLES))]]
    rows += [(None, "x", "aa"), (1, None, "bb"), (2, "y", None)]
    columns = "doc_id long, text string, lang string"
    learned = language_dictionaries(spark.createDataFrame(rows, columns))
    assert set(learned) == set(SYLLABLES)
    fresh = [(at, _text(pick, lang, words).upper(), lang) for at in range(60) for words in (8, 3000 if at < 3 else 50)
             for lang in [pick.choice(list(SYLLABLES))]]
    odd = [(900, None, "aa"), (901, "", "aa"), (902, "12 + 3!", "aa"), (None, None, None)]
    found = detect_languages(spark.createDataFrame(fresh + odd, columns), learned).collect()
    assert len(found) == len(fresh) + len(odd)
    assert sum(r.lang_pred == row[2] for r, row in zip(found, fresh)) >= 0.97 * len(fresh)
    assert all((r.lang_pred, r.score, r.accepted) == ("und", 0, False) for r in found[len(fresh):])


def test_common_opening(spark):
    pick = random.Random(2)
    opening = " ".join(f"notice{pick.randrange(10**6)}" for _ in range(150))
    rows = [(at, f"{opening} {_text(pick, lang, 600)}", lang) for at in range(60) for lang in SYLLABLES]
    learned = language_dictionaries(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert all(len(content.decode()) <= 100 * 8001 for content in learned.values())
    fresh = [(at, _text(pick, lang, 50), lang) for at in range(20) for lang in SYLLABLES]
    found = detect_languages(spark.createDataFrame(fresh, "doc_id long, text string, lang string"), learned).collect()
    assert sum(r.lang_pred == row[2] for r, row in zip(found, fresh)) >= 0.97 * len(fresh)


def test_nothing_learned(spark):
    docs = spark.createDataFrame([(1, "a b", None)], "doc_id long, text string, lang string")
    assert language_dictionaries(docs) == {}
    assert detect_languages(docs, {}).collect()[0].lang_pred == "und"
    assert detect_languages(docs.limit(0), {}).count() == 0
