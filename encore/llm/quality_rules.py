"""Quality rules for texts, evaluated once and judged again under any policy.

A ledger holds for every document what was measured and one bit for each rule
it fails. A policy is a numbered choice of rules. Applying one, or asking what
a rule costs, is arithmetic on the bits and never reads a text again.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.llm.words import utf8

_SYMBOLS = [b"#", b"*", b"$", b"%", b"&", b"|", b"<", b">"]
_SLICE = 64  # texts measured at once

#: What is measured of a text; all are counts.
MEASURES = [
    "n_words",
    "word_chars",  # characters in words
    "n_symbols",  # characters of #*$%&|<>
    "n_lines",  # lines with a word
    "n_dup_lines",  # those equal to an earlier line
    "n_repeat_words",  # words in runs of three that occur twice or more
    "n_distinct_words",
    "n_letters",  # characters that are letters
    "n_upper",  # letters in upper case
    "n_marks",  # exclamation and question marks
]


@dataclass(frozen=True)
class Rule:
    """A rule by name and the condition, over the measures, under which a text fails it."""

    name: str
    fails: str


#: Rule n owns bit n. Ledgers are kept, so add new rules at the end and never reorder them.
RULES = [
    Rule("few_words", "n_words < 50"),
    Rule("repeated_runs", "100 * n_repeat_words > 50 * n_words"),
    Rule("symbols", "10 * n_symbols > 3 * n_words"),
    Rule("repeated_lines", "10 * n_dup_lines > 5 * n_lines"),
    Rule("short_words", "word_chars < 2 * n_words"),
    Rule("long_words", "word_chars > 20 * n_words"),
    Rule("few_letters", "10 * n_letters < 6 * word_chars"),
    Rule("shouting", "10 * n_upper > 5 * n_letters"),
    Rule("marks", "10 * n_marks > 3 * n_words"),
    Rule("few_different_words", "n_words >= 200 AND 100 * n_distinct_words < 5 * n_words"),
]

BASE = ("few_words", "repeated_runs")

#: Policies by version. A published version never changes; a new choice gets a new number.
POLICIES = {
    1: BASE,
    2: tuple(rule.name for rule in RULES),
}


def repeated_run_words(words: np.ndarray, width: int = 3) -> int:
    """How many words lie in a run of ``width`` words that occurs twice or more; equal numbers are equal words."""
    count = len(words) - width + 1
    if count < 2:
        return 0
    runs = words[:count]
    for offset in range(1, width):
        # Renumbered after each step, so that the pair always fits 64 bits.
        runs = np.unique(runs * len(words) + words[offset : offset + count], return_inverse=True)[1]
    repeated = np.bincount(runs)[runs] > 1
    covered = np.zeros(len(words), bool)
    for offset in range(width):
        covered[offset : offset + count] |= repeated
    return int(covered.sum())


def measure(text: bytes) -> tuple[int, ...]:
    """The values of ``MEASURES`` for one text in UTF-8."""
    numbers: dict[bytes, int] = {}
    split = text.split()  # bytes are split at ASCII white space only
    words = np.fromiter((numbers.setdefault(word, len(numbers)) for word in split), np.int64, len(split))
    chars = letters = upper = 0
    # A word's characters are counted once, however often it occurs.
    for word, times in zip((known.decode(errors="replace") for known in numbers), np.bincount(words, minlength=len(numbers)).tolist()):
        chars += times * len(word)
        letters += times * (len(word) if word.isalpha() else sum(map(str.isalpha, word)))
        upper += 0 if word.islower() else times * sum(map(str.isupper, word))
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (
        len(split), chars, sum(map(text.count, _SYMBOLS)), len(lines), len(lines) - len(set(lines)),
        repeated_run_words(words), len(numbers), letters, upper, text.count(b"!") + text.count(b"?"),
    )


def _measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for first in range(0, whole.num_rows, _SLICE):
            batch = whole.slice(first, _SLICE)
            values = zip(*map(measure, utf8(batch.column("text"))))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(column, pa.int64()) for column in values)], ["doc_id", *MEASURES]
            )


def _bit(rule: str) -> int:
    return 1 << [known.name for known in RULES].index(rule)


def mask(rules: Sequence[str]) -> int:
    """The bits of the named rules together."""
    return reduce(int.__or__, map(_bit, rules), 0)


def rule_ledger(docs: DataFrame) -> DataFrame:
    """Measure every whole text and note the rules it fails: doc_id, ``failures`` and ``MEASURES``.

    A null text is measured as an empty one, which has zeros throughout and fails
    ``few_words`` only. Rows without ``doc_id`` or with a repeated one get a row each.
    """
    measured = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        _measured, "doc_id long, " + ", ".join(f"{name} long" for name in MEASURES)
    )
    failures = reduce(Column.bitwiseOR, (F.when(F.expr(rule.fails), F.lit(_bit(rule.name)).cast("long")).otherwise(0) for rule in RULES))
    return measured.select("doc_id", failures.alias("failures"), *MEASURES)


def fails(rules: Sequence[str]) -> Column:
    """Whether a ledger row fails any of the named rules."""
    return F.col("failures").bitwiseAND(mask(rules)) != 0


def apply_policy(ledger: DataFrame, version: int) -> DataFrame:
    """The ledger with the policy's ``version`` and ``kept``, true for documents that fail none of its rules."""
    return ledger.withColumn("policy", F.lit(version)).withColumn("kept", ~fails(POLICIES[version]))


def ablations(ledger: DataFrame, version: int) -> DataFrame:
    """What each rule of a policy does: documents that fail it, and those that only it removes.

    One row per rule of the policy. Without a rule, the policy would keep as many
    documents more as ``only`` says. Documents are first counted by their failed
    rules, so the rest works on one row for each combination that occurs.
    """
    chosen = POLICIES[version]
    patterns = ledger.groupBy(F.col("failures").bitwiseAND(mask(chosen)).alias("_failed")).agg(F.count(F.lit(1)).alias("_n"))
    per_rule = F.explode(F.array(*(F.struct(F.lit(name).alias("rule"), F.lit(_bit(name)).cast("long").alias("bit")) for name in chosen)))
    failed = F.col("_failed").bitwiseAND(F.col("_r.bit")) != 0
    return patterns.select("*", per_rule.alias("_r")).groupBy(F.col("_r.rule").alias("rule")).agg(
        F.sum(F.when(failed, F.col("_n")).otherwise(0)).alias("failing"),
        F.sum(F.when(F.col("_failed") == F.col("_r.bit"), F.col("_n")).otherwise(0)).alias("only"),
    )
