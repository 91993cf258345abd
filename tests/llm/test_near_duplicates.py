"""Near-duplicate groups against a brute-force comparison of all pairs."""

import random
import re

from encore.llm.near_duplicates import drop_near_duplicates, near_duplicates


def _set(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return frozenset()
    return frozenset(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4)))


def _expected(rows):
    sets = {doc_id: _set(text) for doc_id, text in rows}
    label = {doc_id: doc_id for doc_id in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= 75 * len(sets[a] | sets[b]) and label[b] > label[a]:
                    label[b] = label[a]
                    changed = True
    return {(d, len(sets[d]), label[d], label[d] == d) for d in sets}


def _rows():
    pick = random.Random(3)
    vocabulary = [f"w{i}" for i in range(400)]
    rows = []
    for group in range(12):
        base = [pick.choice(vocabulary) for _ in range(120)]
        for copy in range(10):
            words = list(base)
            for _ in range(copy % 4):
                words[pick.randrange(len(words))] = pick.choice(vocabulary)
            rows.append(" ".join(words))
    rows += [None, "", " \t\n", "One two", "one  TWO", "one two three", "É é", "é é", "a b c d e", "A b c\x0bd e"]
    rows.append(" ".join(pick.choice(vocabulary) for _ in range(30_000)))
    pick.shuffle(rows)
    return [(7 * at, text) for at, text in enumerate(rows)]


def test_groups_equal_brute_force(corpus):
    rows = _rows()
    found = {tuple(r) for r in near_duplicates(corpus(rows)).collect()}
    assert found == _expected(rows)


def test_large_bucket_of_chained_copies_equals_brute_force(corpus):
    pick = random.Random(5)
    base = [f"w{pick.randrange(10**6)}" for _ in range(100)]
    rows = []
    for at in range(220):
        words = list(base)
        for _ in range(pick.randrange(5)):
            words[pick.randrange(len(words))] = f"x{pick.randrange(10**6)}"
        rows.append((at, " ".join(words)))
    found = {tuple(r) for r in near_duplicates(corpus(rows)).collect()}
    assert found == _expected(rows)


def test_rows_without_id_and_repeated_rows(corpus):
    text = "one two three four five six seven"
    rows = [(None, text), (None, text), (4, text), (4, text), (9, text)]
    found = sorted(map(tuple, near_duplicates(corpus(rows)).collect()), key=str)
    assert found == sorted([(None, 3, None, True)] * 2 + [(4, 3, 4, True)] * 2 + [(9, 3, 4, False)], key=str)


def test_empty_table(corpus):
    assert near_duplicates(corpus([])).count() == 0


def test_dropping_keeps_all_columns(corpus):
    columns = "doc_id long, text string, component_id string, bucket int, kept boolean"
    rows = [(1, "a b c d e f", "x", 1, False), (2, "A b c d e f", "y", 2, True), (3, None, None, None, None)]
    left = drop_near_duplicates(corpus(rows, columns))
    assert left.columns == ["doc_id", "text", "component_id", "bucket", "kept"]
    assert {r.doc_id for r in left.collect()} == {1, 3}
