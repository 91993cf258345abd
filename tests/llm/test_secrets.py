"""Secrets found through the trigram index equal a full scan. All credentials here are made up."""

import random
import re

from encore.llm.secrets import BASE_RULES, MORE_RULES, find_secrets, trigram_query

PARTS = [
    'Password: "abc/def12"', "token=short", "secret = token: abcdef12", "api_key='x'", "APIKEY:zzzzzzzz", "passwd=1234567",
    "AKIA" + "A1" * 10, "AKIAAKIA1234", "deadbeef" * 3, "deadbeef" * 2 + "xyz", "ghp_" + "a1B2" * 9, "ſecret=abcdefgh",
    "-----BEGIN RSA PRIVATE KEY-----", "xoxb-123456789012", "ftp://me:pass@host", "é ñ", "\n", "plain words", "toKEN", "ken=abcdef",
]


def _scan(text):
    spans = []
    for order, rule in enumerate(BASE_RULES + MORE_RULES):
        for match in re.finditer(rule.pattern, text or ""):
            if len(match[rule.group]) >= rule.least:
                spans.append((match.start(), order, match.end(), rule.kind))
    return [(kind, start, end) for start, _, end, kind in sorted(spans)]


def test_index_equals_full_scan(corpus):
    pick = random.Random(1)
    rows = [pick.choice(["", " "]).join(pick.choice(PARTS) for _ in range(pick.randrange(8))) for _ in range(700)]
    rows += [None, "", "x" * 200_000 + " token: abcdefg"]
    found = {r.doc_id: [tuple(s) for s in r.spans] for r in find_secrets(corpus(rows)).collect()}
    assert found == {at: _scan(text) for at, text in enumerate(rows)}
    assert find_secrets(corpus([])).count() == 0
    assert [r.spans for r in find_secrets(corpus([(None, "a"), (None, "a")])).collect()] == [[], []]


def test_queries():
    assert trigram_query("[0-9a-f]+") is None
    assert trigram_query("abcd") == ("and", (b"abc", b"bcd"))
    assert trigram_query("x(abc|def)?[0-9]+") is None
    assert trigram_query("(abc|DEF)+[0-9]") == ("or", (b"abc", b"def"))
    assert trigram_query("ab?c?de") == ("or", (("and", (b"abc", b"bcd", b"cde")), ("and", (b"abd", b"bde")), ("and", (b"acd", b"cde")), b"ade"))
