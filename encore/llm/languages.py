"""Language of a text by compression.

Zstandard compresses a text once with each language's dictionary, which is
plain text of that language. The dictionary that saves most names the language.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_BLOCK = 4096  # letters compressed at once, so that the dictionary counts all through a long text


def language_dictionaries(docs: DataFrame, documents: int = 100, longest: int = 8000) -> dict[str, bytes]:
    """Whole texts of each value of ``lang``: at most ``documents``, chosen by a hash of their id.

    Only texts of at most ``longest`` characters are chosen from, which bounds what
    the driver gathers. Null texts and languages teach nothing. One pass finds the
    texts of all languages, and each task hands on no more than are asked for.
    """
    known = docs.filter("text IS NOT NULL AND lang IS NOT NULL").filter(F.length("text") <= longest)
    order = Window.partitionBy("lang").orderBy("_at", "text")
    chosen = known.select("lang", "text", F.xxhash64("doc_id").alias("_at")).withColumn("_n", F.row_number().over(order))
    samples: dict[str, list[str]] = {}
    for row in chosen.filter(F.col("_n") <= documents).select("lang", "text").toLocalIterator():
        samples.setdefault(row.lang, []).append(row.text.lower())
    return {lang: "\n".join(sorted(texts)).encode() for lang, texts in samples.items()}


class CompressionClassifier:
    """Compares how well each language's dictionary compresses a text."""

    def __init__(self, dictionaries: dict[str, bytes], level: int = 3):
        self.compressors = {}
        for lang, content in sorted(dictionaries.items()):
            known = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            known.precompute_compress(level=level)
            self.compressors[lang] = zstandard.ZstdCompressor(
                dict_data=known, level=level, write_content_size=False, write_dict_id=False
            )

    def classify(self, text: str | None) -> tuple[str, float]:
        """The language and its lead: the part of the bytes that it saves against the next best."""
        if not text or not self.compressors or not any(map(str.isalpha, text)):
            return "und", 0.0
        text = text.lower()
        blocks = [text[at : at + _BLOCK].encode() for at in range(0, len(text), _BLOCK)]
        sizes = sorted((sum(len(c.compress(block)) for block in blocks), lang) for lang, c in self.compressors.items())
        best, lang = sizes[0]
        return lang, 1 - best / sizes[1][0] if len(sizes) > 1 else 1.0


def detect_languages(docs: DataFrame, dictionaries: dict[str, bytes], margin: float = 0.02) -> DataFrame:
    """Predict the language of every whole text.

    Returns ``doc_id``, ``lang_pred``, ``score`` (0 to 1, the lead over the next
    best language) and ``accepted`` (the lead is at least ``margin``), one row
    per input row. Null texts and texts without a letter are ``und`` with score
    0 and not accepted; so is every text if no language was learned. Equal sizes
    go to the language that comes first in the alphabet.
    """

    def detect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classifier = CompressionClassifier(dictionaries)
        for batch in batches:
            found = [classifier.classify(text.as_py()) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())],
                ["doc_id", "lang_pred", "score"],
            )

    found = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(detect, "doc_id long, lang_pred string, score double")
    return found.withColumn("accepted", (F.col("score") >= margin) & (F.col("lang_pred") != "und"))
