"""Document fingerprints as Merkle trees over sentences, paragraphs and sections.

A fingerprint is text: the digest of the root, then each section with its
paragraphs and their sentences. Equal roots mean equal texts. Otherwise only
the branches that differ have to be looked at, down to the changed paragraphs.
Where a section ends depends on the last paragraph in it alone, so an inserted
paragraph changes one section and not all that follow.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.llm.words import utf8

_SECTION = 4  # mean number of paragraphs in a section


def fingerprint(text: bytes) -> str:
    """The tree of a text: ``root/section,paragraph:sentences,.../section...``."""
    sections, paragraphs, digests = [], [], []
    lines = text.split(b"\n")
    for number, line in enumerate(lines, 1):
        leaves = "".join([xxhash.xxh3_64_hexdigest(sentence)[:8] for sentence in line.split(b". ")])
        digest = xxhash.xxh3_64_intdigest(line)
        paragraphs.append(f"{digest:016x}:{leaves}")
        if digest % _SECTION == 0 or number == len(lines):
            section = ",".join(paragraphs)
            digests.append(xxhash.xxh3_64_hexdigest(section))
            sections.append(f"{digests[-1]},{section}")
            paragraphs = []
    return "/".join([xxhash.xxh3_128_hexdigest("".join(digests) + str(len(text))), *sections])


def _branches(print_: str) -> list[str]:
    return print_.split("/")[1:]


def _differing(one: list[str], other: list[str]) -> tuple[list[str], list[str]]:
    """Both lists without what they share, repeats counted."""
    return list((Counter(one) - Counter(other)).elements()), list((Counter(other) - Counter(one)).elements())


def likeness(one: str, other: str) -> float:
    """Share of sentences that two fingerprints have in common, 0 to 1."""
    if one == other:
        return 1.0

    def leaves(sections: list[str]) -> int:
        return sum(len(p.partition(":")[2]) // 8 for s in sections for p in s.split(",")[1:])

    total = leaves(_branches(one)) + leaves(_branches(other))
    rest = _differing(_branches(one), _branches(other))
    rest = _differing(*([p for s in side for p in s.split(",")[1:]] for side in rest))
    rest = _differing(*([p[at : at + 8] for p in side for at in range(17, len(p), 8)] for side in rest))
    return 1 - (len(rest[0]) + len(rest[1])) / total


def changed_paragraphs(before: str, after: str) -> list[int]:
    """Numbers, from 0, of the paragraphs of ``after`` that ``before`` doesn't have."""
    known, sections = Counter(), Counter(_branches(before))
    for section in _branches(before):
        known.update(section.split(",")[1:])
    changed, number = [], 0
    for section in _branches(after):
        paragraphs = section.split(",")[1:]
        same = sections[section] > 0
        sections[section] -= same
        for paragraph in paragraphs:
            if not same and known[paragraph] <= 0:
                changed.append(number)
            known[paragraph] -= 1
            number += 1
    return changed


def compare_versions(docs: DataFrame, versions: list[str], keep: tuple[str, ...] = ()) -> DataFrame:
    """Fingerprint ``text`` and other text columns of the same row, and compare them.

    Returns ``doc_id``, the columns named in ``keep``, ``fingerprint`` and, for
    each column named in ``versions``, ``<name>_fingerprint`` and
    ``<name>_likeness``, one row per input row. Null texts count as empty; two empty texts are alike (1), an empty
    text and another one are not (0).
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for first in range(0, whole.num_rows, 512):
                batch = whole.slice(first, 512)
                own = [fingerprint(text) for text in utf8(batch.column("text"))]
                columns = {name: batch.column(name) for name in ("doc_id", *keep)}
                columns["fingerprint"] = pa.array(own, pa.string())
                for name in versions:
                    other = [fingerprint(text) for text in utf8(batch.column(name))]
                    columns[f"{name}_fingerprint"] = pa.array(other, pa.string())
                    columns[f"{name}_likeness"] = pa.array(map(likeness, own, other), pa.float64())
                yield pa.RecordBatch.from_pydict(columns)

    types = dict(docs.dtypes)
    schema = ["doc_id long", *(f"`{name}` {types[name]}" for name in keep), "fingerprint string"]
    for name in versions:
        schema += [f"`{name}_fingerprint` string", f"`{name}_likeness` double"]
    return docs.select(F.col("doc_id").cast("long"), "text", *versions, *keep).mapInArrow(compare, ", ".join(schema))
