"""Text quality by perplexity under a model of trusted text.

The model is an interpolated n-gram model over bytes with modified Kneser-Ney
discounts. Spark counts the n-grams of all trusted documents; lower orders
count in how many different places an n-gram continues. Every document gets its
perplexity from the counts it needs, fetched by a sharded join. Part of the
trusted documents stays out of the counts, and their perplexities give each
language the range in which a document passes.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.llm.grams import Values, count_keys, grams, score_blocks, written
from encore.llm.words import distinct
from encore.session import ensure_checkpoint_dir

_ORDER = 4
_TAG = 48  # keys hold the n-gram's code below this bit, and above it what the value is
_SYMBOLS = 257
_BITS = 1 << 27  # places for hashed ids in the bitmap of trusted documents


def _weight_key(order: int) -> int:
    """Tag of what a context leaves to the shorter one; the tag of an n-gram is its order."""
    return _ORDER + order


def kneser_ney(counts: DataFrame) -> DataFrame:
    """Values (``key``, ``value``) of the model from counts of the longest n-grams (``key``, ``n``).

    An n-gram's value is its discounted share in its context; a context's value
    is the weight of the next lower order.
    """
    levels, values = counts.select("key", "n"), None
    for order in range(_ORDER, 0, -1):
        levels = levels.checkpoint()
        # Discounts for n-grams seen once, twice and more often, from the counts of counts.
        seen = dict(levels.filter("n <= 4").groupBy("n").count().toLocalIterator())
        one, two, three, four = (seen.get(n, 0) for n in (1, 2, 3, 4))
        share = one / (one + 2 * two) if one and two else 0.5
        cuts = [1 - 2 * share * two / one if one else 0.5, 2 - 3 * share * three / two if two else 0.5,
                3 - 4 * share * four / three if three else 0.5]
        cut = F.when(F.col("n") == 1, max(cuts[0], 0.1)).when(F.col("n") == 2, max(cuts[1], 0.1)).otherwise(max(cuts[2], 0.1))
        cut = F.least(cut, F.col("n").cast("double"))
        entries = levels.withColumn("cut", cut).withColumn("context", F.shiftright("key", 8))
        contexts = entries.groupBy("context").agg(F.sum("n").alias("total"), F.sum("cut").alias("freed"))
        own = entries.join(contexts, "context").select(
            (F.col("key") + (order << _TAG)).alias("key"), ((F.col("n") - F.col("cut")) / F.col("total")).alias("value")
        )
        rest = contexts.select(
            (F.col("context") + (_weight_key(order) << _TAG)).alias("key"), (F.col("freed") / F.col("total")).alias("value")
        )
        values = own.unionByName(rest) if values is None else values.unionByName(own).unionByName(rest)
        levels = levels.groupBy(F.col("key").bitwiseAND((1 << 8 * (order - 1)) - 1).alias("key")).agg(F.count(F.lit(1)).alias("n"))
    return values


def _keys(texts: list[bytes]) -> np.ndarray:
    """Keys of all values that the n-grams of the texts need, at every order."""
    found, code = [], distinct(grams(texts, _ORDER)[0])
    for order in range(_ORDER, 0, -1):
        found += [code + (order << _TAG), np.unique(code >> 8) + (_weight_key(order) << _TAG)]
        code = np.unique(code & ((1 << 8 * (order - 1)) - 1))
    return np.concatenate(found)


def _perplexity(values: Values):
    def apply(texts: list[bytes]) -> list[np.ndarray]:
        codes, first = grams(texts, _ORDER)
        known, place = np.unique(codes, return_inverse=True)
        chance = np.full(len(known), 1 / _SYMBOLS)
        for order in range(1, _ORDER + 1):
            code = known & ((1 << 8 * order) - 1)
            chance = values.of(code + (order << _TAG)) + chance * values.of((code >> 8) + (_weight_key(order) << _TAG), 1.0)
        sums = np.add.reduceat(np.log(chance)[place], first)
        return [np.exp(-sums / np.diff(np.append(first, len(codes))))]

    return apply


def _listed(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``doc_id`` is among ``ids``, without moving their texts.

    A bitmap of hashed ids, of 16 MB at most, goes to all tasks. The few other
    documents that it lets through are found by their ids alone and taken out.
    """
    place = F.pmod(F.xxhash64("doc_id"), F.lit(_BITS)) + 1
    bucket, bit = F.bitmap_bucket_number(place), F.bitmap_bit_position(place)
    bits = ids.groupBy(bucket.alias("bucket")).agg(F.bitmap_construct_agg(bit).alias("bits"))
    byte = F.conv(F.hex(F.substring("bits", (F.shiftright(bit, 3) + 1).cast("int"), F.lit(1))), 16, 10).cast("long")
    marked = F.getbit(byte, bit.bitwiseAND(7).cast("int")) == 1

    def through(rows: DataFrame) -> DataFrame:
        return rows.withColumn("bucket", bucket).join(F.broadcast(bits), "bucket").filter(marked).select(rows.columns)

    others = written(through(docs.select("doc_id")).join(ids, "doc_id", "left_anti").distinct())
    return through(docs.filter("doc_id IS NOT NULL")).join(others, "doc_id", "left_anti")


def judge_quality(docs: DataFrame, trusted: DataFrame, low: float = 0.002, high: float = 0.99) -> DataFrame:
    """Perplexity of every whole text, and whether it lies in the range of trusted text.

    ``trusted`` lists documents by ``doc_id``. Four of five of them train the
    model; the others set each language's range from their ``low`` to their
    ``high`` quantile. Returns ``doc_id``, ``perplexity`` (per byte), ``lowest``,
    ``highest`` and ``kept``, one row per input row.

    A language without trusted documents, or a null one, takes the range of all
    languages. Null and empty texts are kept only if such texts are trusted.
    Without trusted documents there is no range and everything is kept.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), "lang")
    marks = trusted.select("doc_id").distinct().withColumn("held", F.pmod(F.xxhash64("doc_id"), F.lit(5)) == 0)
    training = _listed(docs, marks.filter("NOT held")).withColumn("learn", F.lit(True))
    counts = count_keys(training, lambda texts: grams(texts, _ORDER)[0])
    scored = score_blocks(docs, kneser_ney(counts), _keys, _perplexity, {"perplexity": "double"}).checkpoint()
    langs = docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("lang")).dropDuplicates(["doc_id"])
    scored = scored.join(langs, "doc_id", "left")
    held = scored.join(marks.filter("held"), "doc_id", "left_semi")
    ends = [F.percentile_approx("perplexity", point, 10_000).alias(name) for point, name in ((low, "_low"), (high, "_high"))]
    common = held.agg(*ends).first()
    ranges = held.filter("lang <> ''").groupBy("lang").agg(*ends)
    return scored.join(ranges, "lang", "left").select(
        "doc_id", "perplexity",
        F.coalesce("_low", F.lit(common["_low"]), F.lit(0.0)).alias("lowest"),
        F.coalesce("_high", F.lit(common["_high"]), F.lit(float("inf"))).alias("highest"),
    ).withColumn("kept", F.col("perplexity").between(F.col("lowest"), F.col("highest")))
