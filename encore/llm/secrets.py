"""Secrets in texts, found through a trigram index.

Each rule's expression gives a Boolean query over the trigrams that a match
must hold. Every block of texts gets an inverted index of those trigrams;
the posting lists answer the queries, and only the texts that remain are
searched with the expression. A rule without a mandatory trigram searches all.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from re import _constants as op
from re import _parser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_VARIANTS = 64  # most alternative strings kept while a query is derived
_TEXTS = 512  # texts in one block of the index


@dataclass(frozen=True)
class Rule:
    """A kind of secret; ``group`` of a match must have ``least`` letters or more."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 0


BASE_RULES = (
    Rule("assign", r"""((?ai:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 20),
    Rule("hex", r"[0-9a-f]{24,}"),
)
MORE_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("code_host", r"gh[opsur]_[A-Za-z0-9]{36,}"),
    Rule("chat", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+"),
    Rule("address", r"[a-z]{2,12}://[^\s/:@]{1,64}:[^\s/:@]{1,64}@"),
)

# A query is None (every text may match), a trigram, or ("and" | "or", queries).


def _join(kind: str, queries: list):
    if kind == "or" and None in queries:
        return None
    queries = list(dict.fromkeys(query for query in queries if query is not None))
    return (kind, tuple(queries)) if len(queries) > 1 else queries[0] if queries else None


def _needs(strings: set[str]):
    """What a text must hold if it holds one of the strings."""
    return _join("or", [
        _join("and", [raw[at : at + 3] for at in range(len(raw) - 2)]) for raw in (s.encode() for s in sorted(strings))
    ])


def _strings(node) -> set[str] | None:
    """All lower-case strings that a part of an expression matches, if they are few."""
    kind, value = node
    if kind is op.LITERAL:
        return {chr(value).lower()}
    if kind is op.IN and all(part[0] is op.LITERAL for part in value):
        return {chr(part[1]).lower() for part in value}
    if kind is op.SUBPATTERN:
        return _sequence_strings(value[3])
    if kind is op.BRANCH:
        parts = [_sequence_strings(part) for part in value[1]]
        return None if None in parts else set().union(*parts)
    if kind is op.MAX_REPEAT and tuple(value[:2]) == (0, 1):
        inner = _sequence_strings(value[2])
        return None if inner is None else inner | {""}
    return None


def _sequence_strings(nodes) -> set[str] | None:
    found = {""}
    for node in nodes:
        part = _strings(node)
        if part is None or len(found) * len(part) > _VARIANTS:
            return None
        found = {a + b for a in found for b in part}
    return found


def trigram_query(pattern: str):
    """The trigrams that every lower-cased match of ``pattern`` holds, as a Boolean query."""

    def derive(nodes):
        needed, run = [], {""}
        for node in nodes:
            part = _strings(node)
            if part is not None and len(run) * len(part) <= _VARIANTS:
                run = {a + b for a in run for b in part}
                continue
            needed.append(_needs(run))
            run = {""} if part is None else part
            kind, value = node
            if kind is op.SUBPATTERN:
                needed.append(derive(value[3]))
            elif kind is op.BRANCH:
                needed.append(_join("or", [derive(branch) for branch in value[1]]))
            elif kind is op.MAX_REPEAT and value[0] > 0:
                needed.append(derive(value[2]))
        return _join("and", [*needed, _needs(run)])

    return derive(_parser.parse(pattern))


def _trigrams(query) -> set[bytes]:
    if query is None or isinstance(query, bytes):
        return {query} - {None}
    return set().union(*map(_trigrams, query[1]))


class SecretScanner:
    """Searches blocks of texts with all rules; earlier rules come first among spans of one start."""

    def __init__(self, rules: tuple[Rule, ...]):
        self.rules = [(rule, re.compile(rule.pattern), trigram_query(rule.pattern)) for rule in rules]
        self.terms = sorted(set().union(*(_trigrams(query) for _, _, query in self.rules)))
        self.numbers = np.zeros(1 << 24, np.uint8 if len(self.terms) < 255 else np.uint16)
        for number, term in enumerate(self.terms, 1):
            self.numbers[int.from_bytes(term, "big")] = number

    def _postings(self, texts: list[str]) -> dict[bytes, np.ndarray]:
        raw = [text.encode().lower() for text in texts]
        letters = np.frombuffer(b"\0\0".join(raw) + b"\0\0", np.uint8).astype(np.uint32)
        numbers = self.numbers[letters[:-2] << np.uint32(16) | letters[1:-1] << np.uint32(8) | letters[2:]]
        at = np.flatnonzero(numbers)
        starts = np.cumsum([0] + [len(text) + 2 for text in raw])
        pairs = np.unique(numbers[at].astype(np.int64) * len(raw) + np.searchsorted(starts, at, "right") - 1)
        edges = np.searchsorted(pairs, np.arange(1, len(self.terms) + 2) * len(raw))
        return {term: pairs[edges[n] : edges[n + 1]] % len(raw) for n, term in enumerate(self.terms)}

    def scan(self, texts: list[str]) -> list[list[tuple[int, int, int]]]:
        """Spans (start, rule number, end) of each text, in code points and sorted."""
        postings, everywhere = self._postings(texts), np.arange(len(texts))

        def answer(query) -> np.ndarray:
            if query is None:
                return everywhere
            if isinstance(query, bytes):
                return postings[query]
            lists = sorted(map(answer, query[1]), key=len)
            if query[0] == "or":
                return np.unique(np.concatenate(lists))
            found = lists[0]
            for other in lists[1:]:
                found = np.intersect1d(found, other, assume_unique=True)
            return found

        spans: list[list[tuple[int, int, int]]] = [[] for _ in texts]
        for number, (rule, expression, query) in enumerate(self.rules):
            for at in answer(query):
                spans[at] += [
                    (match.start(), number, match.end())
                    for match in expression.finditer(texts[at]) if len(match[rule.group]) >= rule.least
                ]
        return [sorted(found) for found in spans]


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = BASE_RULES + MORE_RULES) -> DataFrame:
    """All secrets in every whole text.

    Returns ``doc_id`` and ``spans``, an array of ``kind``, ``start`` and ``end``
    (code points, end exclusive) sorted by start and then by the order of the
    rules, one row per input row. Null and empty texts have an empty array.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = SecretScanner(rules)
        for whole in batches:
            for first in range(0, whole.num_rows, _TEXTS):
                batch = whole.slice(first, _TEXTS)
                found = scanner.scan([text or "" for text in batch.column("text").to_pylist()])
                spans = [[{"kind": rules[n].kind, "start": start, "end": end} for start, n, end in row] for row in found]
                kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(spans, kind)], ["doc_id", "spans"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        find, "doc_id long, spans array<struct<kind: string, start: long, end: long>>"
    )
