"""Repeated line chunks: shared passages go from all places but one, the rest stays."""

import random

from encore.llm.repeated_lines import drop_repeated_chunks, line_chunks


def _line(pick, words):
    return " ".join(f"w{pick.randrange(10**6)}" for _ in range(words))


def test_chunks_cover_every_run_of_lines():
    pick = random.Random(1)
    lines = [_line(pick, pick.choice([0, 1, 5, 9, 15, 40])) for _ in range(60)]
    chunks = line_chunks("\n".join(lines).encode(), 20)
    assert all("\n".join(lines[first:last]).encode() == part for first, last, part in chunks)
    assert len(chunks) <= 2 * len(lines)
    for start in range(60):
        for end in range(start + 1, 61):
            inside = {at for first, last, _ in chunks if start <= first and last <= end for at in range(first, last)}
            filled = {at for at in range(start, end) if lines[at]}
            enough = sum(len(lines[at].split()) for at in filled) >= 20
            assert inside >= filled if enough else not inside


def _runs(lines, least=20):
    """Every shortest run of lines with enough words, by trying all of them."""
    words = [len(line.split()) for line in lines]
    for start in range(len(lines)):
        for end in range(start + 1, len(lines) + 1):
            total = sum(words[start:end])
            if words[start] and words[end - 1] and total >= least and (total - words[start] < least or total - words[end - 1] < least):
                yield start, end, "\n".join(lines[start:end])


def _expected(rows, least=20):
    """Each run stays where it occurs first; other places lose it, but for lines of a run that stays there."""
    texts = {doc_id: text.split("\n") for doc_id, text in sorted(rows)}
    places = {}
    for doc_id, lines in texts.items():
        for start, end, run in _runs(lines, least):
            places.setdefault(run, []).append((doc_id, start, end))
    cut, kept = set(), set()
    for found in places.values():
        for n, (doc_id, start, end) in enumerate(sorted(found) if len(found) > 1 else []):
            (cut if n else kept).update((doc_id, at) for at in range(start, end))
    left = {doc_id: "\n".join(line for at, line in enumerate(lines) if (doc_id, at) not in cut - kept) for doc_id, lines in texts.items()}
    assert all(any(run in text for text in left.values()) for run, found in places.items() if len(found) > 1)
    return left


def test_a_passage_is_not_torn_apart(corpus):
    pick = random.Random(9)
    a, b, c = (_line(pick, 10) for _ in range(3))
    left = drop_repeated_chunks(corpus([f"{a}\n{b}", f"{a}\n{b}\n{c}", f"{b}\n{c}"]))
    assert [r.text for r in left.orderBy("doc_id").collect()] == [f"{a}\n{b}", f"{b}\n{c}", ""]


def test_passages_of_short_lines(corpus):
    pick = random.Random(3)
    passages = ["\n".join(_line(pick, words) for _ in range(count)) for words, count in [(15, 4), (10, 6), (3, 20), (12, 2)]]
    passages += [passages[0].replace("\n", "\n\n"), passages[1] + "\n" + passages[2]]
    rows = []
    for at in range(60):
        lines = [_line(pick, pick.randrange(1, pick.choice([8, 60]))) for _ in range(6)]
        lines.insert(pick.randrange(7), pick.choice(passages))
        rows.append((at, "\n".join(lines)))
    left = {r.doc_id: r.text for r in drop_repeated_chunks(corpus(rows).repartition(3)).collect()}
    assert left == _expected(rows)
    assert all(sum(passage in text for text in left.values()) <= 1 for passage in passages)


def test_passages_stay_once(corpus):
    pick = random.Random(2)
    one = _line(pick, 60)
    many = "\n".join(_line(pick, 12) for _ in range(12))
    short = _line(pick, 5)
    rows = []
    for at in range(40):
        lines = [_line(pick, pick.randrange(1, 50)) for _ in range(6)]
        lines.insert(pick.randrange(6), pick.choice([one, many, short]))
        rows.append((at, "\n".join(lines)))
    rows += [(50, rows[3][1]), (51, one + "\n" + one), (52, "")]
    left = {r.doc_id: r.text for r in drop_repeated_chunks(corpus(rows).repartition(3)).collect()}
    assert left == _expected(rows)
    assert sum(one in text for text in left.values()) == 1
    middle = many.split("\n")[4:8]
    assert sum(line in text for text in left.values() for line in middle) == len(middle)
    assert sum(short in text for text in left.values()) > 1


def test_other_text_under_a_repeated_id(corpus):
    pick = random.Random(5)
    shared, other = _line(pick, 30), _line(pick, 30)
    left = drop_repeated_chunks(corpus([(1, shared), (2, shared), (2, other)])).collect()
    assert sorted((r.doc_id, r.text) for r in left) == sorted([(1, shared), (2, ""), (2, other)])


def test_odd_rows(corpus):
    text = " ".join(f"a{i}" for i in range(30))
    columns = "doc_id long, text string, _repeats string, first int"
    docs = corpus([(1, text, "k", 1), (1, text, "k", 2), (2, text, None, 3), (None, text, "k", 4), (3, None, "k", 5)], columns)
    left = drop_repeated_chunks(docs)
    assert left.columns == docs.columns
    assert {r["first"]: r.text for r in left.collect()} == {1: text, 2: text, 3: "", 4: text, 5: None}
    assert drop_repeated_chunks(docs.limit(0)).count() == 0
