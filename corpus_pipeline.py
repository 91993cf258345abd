"""Clean a corpus and pack it into token sequences for training.

The stages drop toxic documents, passages that repeat across documents, near
copies and documents that hold benchmark passages, and then cut what is left
into token sequences. Each stage takes ``(spark, docs, folder)`` and reads what
the stage before it wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from encore.llm.decontamination import drop_contaminated
from encore.llm.near_duplicates import drop_near_duplicates
from encore.llm.packing import pack
from encore.llm.repeated_lines import drop_repeated_chunks
from encore.llm.toxicity import drop_toxic, fit_toxicity
from encore.session import new_run_dir


def without_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that a network trained on the labelled ones judges toxic."""
    return drop_toxic(docs, fit_toxicity(docs, spark.read.parquet(f"{folder}/labels.parquet")))


def without_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave each passage that repeats across documents in one place."""
    return drop_repeated_chunks(docs)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return drop_near_duplicates(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that hold benchmark passages."""
    return drop_contaminated(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut the documents into token sequences of power-of-two lengths."""
    return pack(docs)


STAGES = [
    ("toxicity", without_toxic),
    ("line_dedup", without_repeated_passages),
    ("near_duplicates", without_near_duplicates),
    ("decontamination", without_benchmark),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``; each result is written and read again."""
    target = new_run_dir(spark, "corpus")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{target}/{name}")
        docs = spark.read.parquet(f"{target}/{name}")
    return docs
