"""Corpus jobs over a folder of input tables, each ``(spark, folder) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.clusters import centroid_digest, cluster_vectors
from encore.llm.code_lengths import score_texts
from encore.llm.decontamination import find_passages
from encore.llm.hard_negatives import mine_hard_negatives
from encore.llm.languages import detect_languages, language_dictionaries
from encore.llm.near_duplicates import near_duplicates
from encore.llm.packing import pack
from encore.llm.quality import judge_quality
from encore.llm.quality_rules import BASE, apply_policy, fails, rule_ledger
from encore.llm.repeated_lines import drop_repeated_chunks
from encore.llm.secrets import BASE_RULES, find_secrets
from encore.llm.toxicity import fit_toxicity, score_toxicity


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def _fold(folds: int) -> Column:
    """A document's fold, from the checksum of its id as text."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds, F.lit(-1))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicate documents and mark the one to keep of each group."""
    return near_duplicates(_documents(spark, folder))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Cut all documents into unpadded token sequences of power-of-two lengths."""
    return pack(_documents(spark, folder), with_ids=False).drop("ids")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents for toxicity with a network trained on two of three folds."""
    docs, labels = _documents(spark, folder), spark.read.parquet(f"{folder}/labels.parquet")
    model = fit_toxicity(docs, labels.filter(_fold(3).isin(0, 2)))
    return score_toxicity(docs, model).select(
        "doc_id", (_fold(3) == 1).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"),
        "threshold", "toxic",
    )


def documents_without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """All documents, with passages that repeat across them left in one place only."""
    return drop_repeated_chunks(_documents(spark, folder))


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a passage of the benchmark, with the item and its edits."""
    return find_passages(_documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the language of all documents from dictionaries learned on four of five folds."""
    docs = _documents(spark, folder)
    return detect_languages(docs, language_dictionaries(docs.filter(_fold(5) > 0))).select(
        "doc_id", (_fold(5) == 0).alias("held_out"), "lang_pred", "score", "accepted"
    )


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Find secrets in all documents; count the base kinds and list all spans."""
    found = find_secrets(_documents(spark, folder))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    kinds = [rule.kind for rule in BASE_RULES]
    base = F.filter("spans", lambda s: s["kind"].isin(kinds))
    return found.select(
        "doc_id", *map(count, kinds), F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans")
    )


def text_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents by context-tree weighting, learned on six of seven folds."""
    return score_texts(_documents(spark, folder), _fold(7) != 2).withColumn("held_out", _fold(7) == 2)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Judge all documents by their perplexity under a model of those labelled as good."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    return judge_quality(_documents(spark, folder), labels.filter("quality = 1"))


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Group all embeddings around 40 centroids; each vector with its cluster and the tightness of both."""
    found = cluster_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
    total = sum(found.inertia.values())
    # One row for each of the 40 clusters.
    clusters = spark.createDataFrame(
        [(n, inertia, total, centroid_digest(found.centroids[n])) for n, inertia in found.inertia.items()],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string",
    )
    return found.members.join(F.broadcast(clusters), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Measure all documents, note the quality rules each one fails, and judge them by the newest policy."""
    return apply_policy(rule_ledger(_documents(spark, folder)), version=2).withColumn("base_failed", fails(BASE))


def hard_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Mine hard negatives for every fiftieth embedding among all of them.

    Every seventh vector first gets the next label, so that some near neighbours
    differ in label as they do where labels are noisy.
    """
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    noisy = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return mine_hard_negatives(vectors.withColumn("label", noisy), F.col("vec_id") % 50 == 0)
