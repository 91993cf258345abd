"""Measures equal a plain count, and policies and ablations follow from the ledger alone."""

import random
import re

from encore.llm.quality_rules import MEASURES, POLICIES, RULES, ablations, apply_policy, measure, rule_ledger


def _plain(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    runs = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    inside = {i + k for i, run in enumerate(runs) if runs.count(run) > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    letters = [c for c in text if c.isalpha()]
    return {
        "n_words": len(words), "word_chars": sum(map(len, words)), "n_symbols": sum(c in "#*$%&|<>" for c in text),
        "n_lines": len(lines), "n_dup_lines": sum(line in lines[:i] for i, line in enumerate(lines)), "n_repeat_words": len(inside),
        "n_distinct_words": len(set(words)), "n_letters": len(letters), "n_upper": sum(c.isupper() for c in letters),
        "n_marks": sum(c in "!?" for c in text),
    }


def _texts():
    pick = random.Random(3)
    parts = ["a", "b", "Straße", "ÉTÉ", "#x", "|", "<b>", "wow!", "日本", "🙂", "x y", "1.5", "ǅ"]
    gaps = [" ", " ", " ", "\n", "\n\n", "\t", "\r\n", "\x0b", "\x1c", " "]
    random_texts = ["".join(pick.choice(parts[: pick.choice([2, 13])]) + pick.choice(gaps) for _ in range(n)) for n in range(60)]
    return random_texts + ["", " \n \n", "one", "a b c a b c", "a a a", "a a a a", "x\nx\n x\nx", "\n\n"]


def test_measures_equal_a_plain_count():
    for text in _texts():
        assert dict(zip(MEASURES, measure(text.encode()))) == _plain(text), text


def test_policies_and_ablations(corpus):
    good = " ".join(f"word{i} and" for i in range(60))
    texts = [good, None, "", "few words", good + " #" * 60, good.upper(), " ".join(["one two three"] * 40), good + "\n" + "!? " * 90, good]
    ledger = rule_ledger(corpus([*enumerate(texts), (None, good), (0, good)]))
    rows = ledger.collect()
    assert len(rows) == len(texts) + 2
    for version, rules in POLICIES.items():
        names = {r.doc_id: {rule.name for n, rule in enumerate(RULES) if r.failures >> n & 1 and rule.name in rules} for r in rows}
        kept = {r.doc_id: r.kept for r in apply_policy(ledger, version).collect()}
        assert kept == {doc_id: not failed for doc_id, failed in names.items()} and kept[0] and not kept[1]
        found = {r.rule: (r.failing, r.only) for r in ablations(ledger, version).collect()}
        assert found == {
            rule: (sum(rule in failed for failed in names.values()), sum(failed == {rule} for failed in names.values())) for rule in rules
        }


def test_empty_table(corpus):
    assert rule_ledger(corpus([])).count() == 0
    assert ablations(rule_ledger(corpus([])), 2).count() == 0
