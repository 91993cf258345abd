"""Benchmark passages against an exhaustive alignment."""

import random

import numpy as np

from encore.llm.decontamination import PassageIndex, aligned_edits, drop_contaminated, find_passages


def _distance(item, text):
    """Fewest edits between ``item`` and any part of ``text``, over the full matrix."""
    row = [0] * (len(text) + 1)
    for i, a in enumerate(item, 1):
        new = [i]
        for j, b in enumerate(text, 1):
            new.append(min(row[j - 1] + (a != b), row[j] + 1, new[j - 1] + 1))
        row = new
    return min(row)


def _prose(pick, words):
    return " ".join("".join(pick.choice(["th", "en", "or", "ing", "é", "st"]) for _ in range(pick.randrange(1, 5))) for _ in range(words))


def test_banded_alignment():
    pick = random.Random(1)
    for _ in range(60):
        item = bytes(pick.choice(b"abc") for _ in range(20))
        text = bytes(pick.choice(b"abc") for _ in range(40))
        full = _distance(item, text)
        args = np.frombuffer(item, np.uint8), np.frombuffer(text, np.uint8)
        assert aligned_edits(*args, -20, 40, 19) == full


def test_passages_equal_exhaustive_alignment(corpus):
    pick = random.Random(4)
    items = [(i, _prose(pick, pick.randrange(8, 40))) for i in range(8)] + [(90, None), (91, "short")]
    rows = []
    for at in range(60):
        text = _prose(pick, pick.randrange(1, 60))
        if at % 2:
            item = list(pick.choice(items[:8])[1])
            for _ in range(pick.randrange(0, 12)):
                item[pick.randrange(len(item))] = pick.choice(["", "x", "yz"])
            cut = pick.randrange(len(text))
            text = text[:cut] + "".join(item).upper().replace(" ", "\n") + text[cut:]
        rows.append((at, text))
    rows += [(100, None), (101, ""), (102, items[0][1])]
    found = {(r.doc_id, r.item_id) for r in find_passages(corpus(rows), corpus(items, "item_id int, text string")).collect()}
    lower = lambda text: "".join(c.lower() if c < "\x80" else c for c in text).replace("\n", " ").encode()
    expected = {
        (doc_id, item_id)
        for doc_id, text in rows if text
        for item_id, item in items[:8]
        if _distance(lower(item), lower(text)) <= int(len(item.encode()) * 0.05)
    }
    assert expected and found == expected


def test_short_items_with_an_edit(corpus):
    pick = random.Random(8)
    letters = lambda n: "".join(pick.choice("abcdefgh ") for _ in range(n))
    items = [(n, letters(n)) for n in range(12, 41)]
    rows = []
    for at in range(300):
        item = list(pick.choice(items)[1])
        for _ in range(pick.randrange(3)):
            item[pick.randrange(len(item))] = pick.choice(["", "x", "yz"])
        rows.append((at, letters(pick.randrange(30)) + "".join(item) + letters(pick.randrange(30))))
    found = {(r.doc_id, r.item_id) for r in find_passages(corpus(rows), corpus(items, "item_id int, text string")).collect()}
    expected = {(a, b) for a, text in rows for b, item in items if _distance(item.encode(), text.encode()) <= len(item) // 20}
    assert expected and found == expected


def test_many_blanks_are_counted_in_parts():
    item = b"x = 1" + b" " * 300 + b"y = 2"
    index = PassageIndex([(7, item), (8, b"another item that has no blanks in a row")], 0.05)
    text = b" " * 20_000 + item + b" " * 1000
    parts = [len(owners) for owners, _ in index._hits(np.frombuffer(text, np.uint8))]
    assert len(parts) > 4 and max(parts) < 1.1 * (1 << 20)
    assert {found[1] for found in index.search([text])} == {7}


def test_dropping_and_empty_tables(corpus):
    docs = corpus([(1, "say: the quick brown fox jumps", "a"), (2, "else", "b"), (None, None, None)], "doc_id long, text string, _id string")
    items = corpus([(5, "The quick brown fox")], "item_id int, text string")
    left = drop_contaminated(docs, items)
    assert left.columns == docs.columns and {r.doc_id for r in left.collect()} == {2, None}
    nameless = corpus([(None, "say: the quick brown fox jumps"), (None, "else"), (None, None)])
    assert {r.text for r in drop_contaminated(nameless, items).collect()} == {"else", None}
    assert drop_contaminated(docs, items.limit(0)).count() == 3
    assert find_passages(docs.limit(0), items).count() == 0
