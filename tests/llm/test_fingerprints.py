"""Fingerprints: equal texts have equal roots, and changes are located."""

import random

from encore.llm.fingerprints import changed_paragraphs, compare_versions, fingerprint, likeness


def _text(pick, paragraphs):
    return "\n".join(". ".join(f"s{pick.randrange(10**9)} word" for _ in range(pick.randrange(1, 6))) for _ in range(paragraphs))


def test_changes_are_located():
    pick = random.Random(1)
    for _ in range(50):
        lines = _text(pick, 40).split("\n")
        edited = list(lines)
        at = pick.randrange(40)
        edited[at] += " more"
        edited.insert(at, "new one")
        one, other = fingerprint("\n".join(lines).encode()), fingerprint("\n".join(edited).encode())
        assert changed_paragraphs(one, other) == [at, at + 1]
        assert 0.9 < likeness(one, other) < 1 and likeness(one, other) == likeness(other, one)


def test_likeness_counts_shared_sentences():
    one, other = fingerprint(b"a. b. c\nd"), fingerprint(b"a. b. x\ne. d")
    assert likeness(one, other) == 1 - 3 / 9
    assert likeness(fingerprint(b""), fingerprint(b"a")) == 0
    assert fingerprint(b"a\nb") != fingerprint(b"a\nb\n")


def test_versions(corpus):
    pick = random.Random(2)
    text = _text(pick, 3000)
    rows = [(1, text, text, "k"), (1, text, None, "k"), (None, None, "", None), (3, "", "a", "z")]
    docs = corpus(rows, "doc_id long, text string, other string, fingerprint string")
    found = compare_versions(docs, ["other"]).collect()
    assert [r.other_likeness for r in found] == [1, 0, 1, 0]
    assert found[0].fingerprint == found[0].other_fingerprint == found[1].fingerprint
    assert compare_versions(docs.limit(0), ["other"]).count() == 0
