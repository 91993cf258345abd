"""Token sequences for training, without padding and without mixing documents.

Every document is cut into pieces whose lengths are powers of two: as many of
the full length as fit, then one for each binary digit of the rest. A piece is
a whole sequence by itself, so no sequence crosses documents and none needs
padding. Sequences of equal length are numbered one after another, so a
training job reads batches of one length as ranges of ``sequence_id``.
"""

from __future__ import annotations

import base64
import json
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from encore.session import ensure_checkpoint_dir

#: How byte-level text is split before merges apply.
_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_END = np.zeros(1, np.uint32)  # id 0 ends every document


def load_encoder(folder: str, name: str = "byte_bpe_50k") -> tiktoken.Encoding:
    """The byte-level vocabulary ``name`` in ``folder``, read from its merge ranks and its list of added tokens, if any."""
    with open(os.path.join(folder, f"{name}.tiktoken"), "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    added, listed = {}, os.path.join(folder, f"{name}.json")
    if os.path.exists(listed):
        with open(listed, encoding="utf-8") as file:
            added = {token["content"]: token["id"] for token in json.load(file)["added_tokens"]}
    return tiktoken.Encoding(name, pat_str=_PATTERN, mergeable_ranks=ranks, special_tokens=added)


class TextEncoder:
    """Token ids of texts; ``name`` is a byte-level vocabulary in ``folder``.

    The fast encoder gives up on white space that runs on for hundreds of
    thousands of characters. Such texts go to the slower one, which gives the same ids.
    """

    def __init__(self, folder: str, name: str = "byte_bpe_50k"):
        self._fast, self._slow, self._listed = load_encoder(folder, name), None, os.path.join(folder, f"{name}.json")

    def encode(self, text: str) -> np.ndarray:
        try:
            return self._fast.encode_to_numpy(text, allowed_special="all")
        except ValueError:
            self._slow = self._slow or Tokenizer.from_file(self._listed)
            return np.array(self._slow.encode(text, add_special_tokens=False).ids, np.uint32)


def binary_lengths(tokens: int, longest: int) -> list[int]:
    """Lengths of the pieces of a document, longest first; all are powers of two."""
    rest = tokens % longest
    return [longest] * (tokens // longest) + [1 << bit for bit in reversed(range(rest.bit_length())) if rest >> bit & 1]


def _cut(folder: str, longest: int, with_ids: bool):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, task, counts = TextEncoder(folder), TaskContext.get().partitionId(), {}
        for whole in batches:
            for first in range(0, whole.num_rows, 256):
                batch, rows, ids = whole.slice(first, 256), [], []
                for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                    tokens = np.concatenate([encoder.encode(text or ""), _END]).astype("<u4")
                    start = 0
                    for length in binary_lengths(len(tokens), longest):
                        piece = tokens[start : start + length]
                        place = counts[length] = counts.get(length, -1) + 1
                        rows.append((doc_id, start, length, zlib.crc32(piece), len(tokens), task, place))
                        ids.append(piece.view(np.int32) if with_ids else None)
                        start += length
                columns = [pa.array(column, pa.int64()) for column in zip(*rows)]
                yield pa.RecordBatch.from_arrays(
                    [*columns, pa.array(ids, pa.list_(pa.int32()))],
                    ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "task", "place", "ids"],
                )

    return cut


def pack(docs: DataFrame, folder: str | None = None, longest: int = 1024, with_ids: bool = True) -> DataFrame:
    """Cut the tokens of every document into sequences of power-of-two lengths.

    ``folder`` holds the vocabulary files and defaults to ``TOKENIZER_DIR``; it
    must exist on every executor. ``longest`` is a power of two. Returns one row
    per sequence: ``doc_id``, ``start`` (tokens of the document before it),
    ``length``, ``ids_crc32``, ``doc_tokens``, ``sequence_id``, ``offset`` (always
    0) and ``ids``, which is null unless ``with_ids``.

    An added token of the vocabulary, such as ``<|endoftext|>``, gets its own id
    where a text spells it. A null or empty text is its end token alone. Rows without ``doc_id`` or with
    a repeated one are packed like any other. An empty table gives no sequence.
    """
    if longest < 1 or longest & (longest - 1):
        raise ValueError("longest must be a power of two")
    ensure_checkpoint_dir(docs.sparkSession)
    # The checkpoint fixes which task numbered which piece.
    pieces = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        _cut(folder or os.environ["TOKENIZER_DIR"], longest, with_ids),
        "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, task long, place long, ids array<int>",
    ).checkpoint()
    # One row for each task and length, so a single window over them stays small.
    before = Window.orderBy("length", "task").rowsBetween(Window.unboundedPreceding, -1)
    firsts = pieces.groupBy("task", "length").agg(F.count(F.lit(1)).alias("_n")).select(
        "task", "length", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_first")
    )
    return pieces.join(firsts, ["task", "length"]).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens",
        (F.col("_first") + F.col("place")).alias("sequence_id"), F.lit(0).cast("long").alias("offset"), "ids",
    )
