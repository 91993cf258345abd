"""The song catalogue over time: artist locations, merged deliveries and forgiving song links."""

from __future__ import annotations

import unicodedata
from datetime import datetime

import pandas as pd
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql import Window

from encore.operators.tables import TableSet
from encore.plans.staging import is_play

_SAYS_SOMETHING = r"[^ \t\n\x0B\f\r]"


# ---------------------------------------------------------------- artist locations

def artist_location_history(deliveries: DataFrame) -> DataFrame:
    """One row per artist and location spell: valid_from, valid_to (the next spell's start), is_current.

    In each delivery an artist has the location that most of its songs carry;
    ties go to the first in code-point order. Blank locations say nothing. The
    window sees one row per artist and delivery, however many songs there are.
    """
    votes = deliveries.filter(F.col("artist_location").rlike(_SAYS_SOMETHING)).groupBy(
        "artist_id", "delivered_at", "artist_location"
    ).agg(F.countDistinct("song_id").alias("_songs"))
    chosen = votes.groupBy("artist_id", "delivered_at").agg(
        F.min(F.struct(-F.col("_songs"), F.col("artist_location").alias("location"))).alias("_best")
    ).select("artist_id", "delivered_at", "_best.location")
    in_time = Window.partitionBy("artist_id").orderBy("delivered_at")
    before = F.lag("location").over(in_time)
    spells = chosen.withColumn("_starts", before.isNull() | (before != F.col("location"))).filter("_starts")
    return spells.withColumn("valid_to", F.lead("delivered_at").over(in_time)).select(
        "artist_id", "location", F.col("delivered_at").alias("valid_from"), "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
    )


def plays_by_artist_location(fact: DataFrame, history: DataFrame) -> DataFrame:
    """Plays, artists and listeners by where the artist lived when the song was played.

    ``fact`` has artist_id, start_time and user_id. A play meets at most one
    spell of its artist; without one its location is NULL.
    """
    plays = fact.filter(F.col("artist_id").isNotNull()).select("artist_id", "start_time", "user_id").alias("p")
    spells = history.alias("h")
    lived = (
        (F.col("p.artist_id") == F.col("h.artist_id"))
        & (F.col("h.valid_from") <= F.col("p.start_time"))
        & (F.col("h.valid_to").isNull() | (F.col("p.start_time") < F.col("h.valid_to")))
    )
    per_listener = plays.join(spells, lived, "left").groupBy("h.location", "p.artist_id", "p.user_id").agg(
        F.count(F.lit(1)).alias("_n")
    )
    return per_listener.groupBy("location").agg(
        F.sum("_n").alias("plays"), F.countDistinct("artist_id").alias("artists"),
        F.countDistinct("user_id").alias("listeners"),
    )


# ---------------------------------------------------------------- merged deliveries

MERGED_SONGS = T.StructType([
    T.StructField("song_id", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("artist_id", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("duration", T.DoubleType()),
])
_VALUES = [f.name for f in MERGED_SONGS.fields[1:]]


def merge_delivery(tables: TableSet, delivery: DataFrame, table: str = "merged_songs") -> dict[str, int]:
    """Merge one delivery into the stored songs table by song id; counts of what it did.

    Of several records of a song the greatest (file_name, title, artist_id,
    year, duration) counts. The table is replaced as a whole once the merged
    rows are written, so a merge that fails leaves the earlier rows, and the
    same delivery merged again changes nothing.
    """
    tables.create_if_missing({table: MERGED_SONGS})
    news = delivery.groupBy("song_id").agg(F.max(F.struct("file_name", *_VALUES)).alias("_new"))
    stored = tables.table(table).select("song_id", F.struct(*_VALUES).alias("_old"))
    both = stored.join(news, "song_id", "full")
    differs = _differs("_old", "_new")
    delivered, known = F.col("_new").isNotNull(), F.col("_old").isNotNull()
    done = Observation()
    merged = both.observe(
        done,
        F.count_if(delivered & ~known).alias("inserted"),
        F.count_if(delivered & known & differs).alias("changed"),
        F.count_if(delivered & known & ~differs).alias("unchanged"),
        F.count(F.lit(1)).alias("songs_total"),
    )
    tables.replace(table, merged.select(
        "song_id", *[F.when(delivered, F.col(f"_new.{c}")).otherwise(F.col(f"_old.{c}")).alias(c) for c in _VALUES]
    ))
    return done.get


def _differs(old: str, new: str) -> Column:
    same = F.lit(True)
    for c in _VALUES:
        same = same & F.col(f"{old}.{c}").eqNullSafe(F.col(f"{new}.{c}"))
    return ~same


def merge_deliveries(tables: TableSet, deliveries: DataFrame) -> list[tuple[datetime, int, int, int, int, int]]:
    """Merge every delivery in time order; per delivery its time, records and the counts of the merge."""
    report = []
    for row in deliveries.groupBy("delivered_at").count().orderBy("delivered_at").collect():
        at = F.lit(row["delivered_at"].isoformat(sep=" ")).cast("timestamp_ntz")
        did = merge_delivery(tables, deliveries.filter(F.col("delivered_at") == at))
        report.append((row["delivered_at"], row["count"], *[
            did[c] for c in ("inserted", "changed", "unchanged", "songs_total")
        ]))
    return report


# ---------------------------------------------------------------- forgiving links

@F.pandas_udf(T.StringType())
def caseless_key(text: pd.Series) -> pd.Series:
    """Text with letter case, outer white space and the composed or decomposed form taken out."""
    return text.map(
        lambda t: unicodedata.normalize("NFC", unicodedata.normalize("NFD", t.strip()).casefold()), na_action="ignore"
    )


def catalogue_links(logs: DataFrame, songs: DataFrame) -> DataFrame:
    """Each played (song, artist, length) with the catalogue song of the nearest length, and its plays.

    Title and artist must agree but for letter case, outer white space and
    Unicode form. Spark has no function for Unicode forms, so the keys come from
    Arrow batches, over distinct plays and records only. Ties go to the
    smallest song id, then artist id.
    """
    played = logs.filter(is_play()).groupBy("song", "artist", "length").agg(F.count(F.lit(1)).alias("plays"))
    played = played.withColumn("_title", caseless_key("song")).withColumn("_name", caseless_key("artist"))
    records = songs.groupBy("title", "artist_name", "duration").agg(
        F.min(F.struct("song_id", "artist_id")).alias("_ids")
    ).select(caseless_key("title").alias("_title"), caseless_key("artist_name").alias("_name"), "duration", "_ids")
    gap = F.abs(F.col("duration") - F.col("length"))
    nearest = F.min(F.when(gap.isNotNull(), F.struct(gap.alias("gap"), F.col("_ids.song_id"), F.col("_ids.artist_id"))))
    linked = played.join(records, ["_title", "_name"], "left").groupBy("song", "artist", "length", "plays").agg(
        nearest.alias("_best")
    )
    return linked.select(
        "song", "artist", "length", "_best.song_id", "_best.artist_id", F.col("_best.gap").alias("gap_seconds"), "plays"
    )
