"""Passages that repeat across documents, removed by content-defined chunks of lines.

From each line on, and up to each line, the shortest chunk that has enough words
is looked up. Where a chunk ends depends only on the lines inside it, so a
passage is cut alike wherever it stands, and its chunks cover it from its first
line to its last. Of all equal chunks in the corpus the first one stays and the
others are removed. Chunks are equal if 128 bits of their SHA-256 are, so the
texts themselves need not be brought together.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.llm.words import utf8
from encore.session import ensure_checkpoint_dir

_KEY = 16  # bytes of a chunk's key


def line_chunks(text: bytes, least: int) -> list[tuple[int, int, bytes]]:
    """First line, line after the last, and bytes of the chunks of a text; they overlap.

    A chunk has ``least`` words or more, and fewer without its first line or
    without its last one. It begins and ends with a line that has words.
    """
    lines = text.split(b"\n")
    filled = [(at, words) for at, words in enumerate(len(line.split()) for line in lines) if words]
    spans, start, total = set(), 0, 0
    for last, words in filled:
        total += words
        while total >= least:  # these starts lacked words before this line
            spans.add((filled[start][0], last + 1))
            total -= filled[start][1]
            start += 1
        if start:
            spans.add((filled[start - 1][0], last + 1))
    return [(first, last, b"\n".join(lines[first:last])) for first, last in sorted(spans)]


def _keyed(least: int):
    def chunk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for first in range(0, whole.num_rows, 1024):
                batch = whole.slice(first, 1024)
                rows = [
                    (doc_id, start, end, hashlib.sha256(part).digest()[:_KEY])
                    for doc_id, text in zip(batch.column("doc_id").to_pylist(), utf8(batch.column("text")))
                    for start, end, part in line_chunks(text, least)
                ]
                if rows:
                    columns = list(zip(*rows))
                    types = [pa.int64(), pa.int32(), pa.int32(), pa.binary()]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(column, kind) for column, kind in zip(columns, types)], ["doc_id", "first", "last", "key"]
                    )

    return chunk


def drop_repeated_chunks(docs: DataFrame, least: int = 20) -> DataFrame:
    """``docs`` with passages of ``least`` words or more left in one place only.

    A passage is a run of whole lines that occurs in more than one place. Its
    chunks, the shortest runs with enough words, each stay in the place with the smallest
    ``doc_id``, then the earliest line. A line of a chunk that stays is never
    removed for another one, so every chunk still stands whole somewhere. Blank
    lines around a passage stay. All rows and columns are returned; only ``text``
    changes, and may become empty. Repeats inside one document count too.

    Null texts stay null. Rows without ``doc_id`` are left as they are. Rows that
    repeat a ``doc_id`` are treated alike where their lines are equal. An empty
    table gives an empty result.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("long"), "text").filter("doc_id IS NOT NULL")
    chunks = texts.mapInArrow(_keyed(least), "doc_id long, first int, last int, key binary").checkpoint()
    firsts = (
        chunks.groupBy("key").agg(F.min(F.struct("doc_id", "first")).alias("stay"), F.count(F.lit(1)).alias("_n"))
        .filter("_n > 1").select("key", F.col("stay.doc_id").alias("_doc"), F.col("stay.first").alias("_first"))
    )
    stays = (F.col("doc_id") == F.col("_doc")) & (F.col("first") == F.col("_first"))
    repeats = (
        chunks.join(firsts, "key").groupBy(F.col("doc_id").alias("_id"))
        .agg(F.collect_set(F.struct("first", "last", "key", stays.alias("stays"))).alias("_repeats"))
        .filter(F.exists("_repeats", lambda r: ~r["stays"]))
    )
    found, lines = repeats["_repeats"], F.split(docs["text"], "\n")

    def key(first: Column, last: Column) -> Column:
        return F.substring(F.unhex(F.sha2(F.array_join(F.slice(lines, first + 1, last - first), "\n"), 256)), 1, _KEY)

    def numbers(chosen: Column) -> Column:
        return F.flatten(F.transform(chosen, lambda r: F.sequence(r["first"], r["last"] - 1)))

    # Rows that repeat a doc_id may hold other lines at the same place.
    gone = numbers(F.filter(found, lambda r: ~r["stays"] & (key(r["first"], r["last"]) == r["key"])))
    cut = F.array_except(gone, numbers(F.filter(found, lambda r: r["stays"])))
    places = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), cut)
    left = F.array_join(F.transform(places, lambda at: F.get(lines, at)), "\n")
    text = F.when(found.isNull(), docs["text"]).otherwise(left).alias("text")
    joined = docs.join(repeats, docs["doc_id"] == repeats["_id"], "left")
    return joined.select(*(text if name == "text" else docs[name] for name in docs.columns))
