"""Hour-sliced fact loads that are safe to retry and backfill.

The plays fact is stored partitioned by the hour of its start time. Loading
an hour rebuilds that hour's rows from the source and replaces exactly that
hour's partition (dynamic partition overwrite), so a retry or a late backfill
never doubles or loses rows and other hours are never touched.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from encore.functions.clock import hour_start
from encore.operators.tables import COMPRESSION
from encore.plans.hourly import fact_from_staged, staged_plays

HOUR_MS = 3_600_000

HOURLY_FACT = T.StructType([
    T.StructField("songplay_id", T.StringType()),
    T.StructField("start_time", T.TimestampNTZType()),
    T.StructField("user_id", T.IntegerType()),
    T.StructField("level", T.StringType()),
    T.StructField("song_id", T.StringType()),
    T.StructField("artist_id", T.StringType()),
    T.StructField("session_id", T.IntegerType()),
    T.StructField("location", T.StringType()),
    T.StructField("user_agent", T.StringType()),
    T.StructField("hour_start", T.TimestampNTZType()),
])


def _epoch_ms(t: dt.datetime) -> int:
    return int((t - dt.datetime(1970, 1, 1)).total_seconds() * 1000)


def hour_rows(spark: SparkSession, logs: DataFrame, songs: DataFrame, hours: Sequence[dt.datetime]) -> DataFrame:
    """Fact rows (as the hourly fact builds them) of plays starting in any of ``hours``.

    The event-time range of the requested hours is pushed to the scan; the
    exact hour set is applied with a broadcast semi-join against the list of
    requested hours, whose size is bounded by the request, not by the data.
    """
    hours = sorted(set(hours))
    low, high = _epoch_ms(hours[0]), _epoch_ms(hours[-1]) + HOUR_MS
    # Start seconds are whole, so ts in [low, high) selects exactly those seconds.
    in_range = logs.filter((F.col("ts") >= F.lit(low)) & (F.col("ts") < F.lit(high)))
    wanted = spark.createDataFrame([(h,) for h in hours], T.StructType([T.StructField("hour_start", T.TimestampNTZType())]))
    plays = staged_plays(in_range).withColumn("hour_start", hour_start("start_time"))
    plays = plays.join(F.broadcast(wanted), "hour_start", "left_semi")
    return fact_from_staged(plays, songs, extra=["hour_start"])


def replace_hours(
    spark: SparkSession, logs: DataFrame, songs: DataFrame, target: str, hours: Sequence[dt.datetime]
) -> None:
    """Rebuild the given hours and replace exactly their partitions in ``target``.

    Partitions of other hours are kept. Each hour also gets one marker row
    without a start time, which readers leave out: it makes an hour whose plays
    have vanished from the source replace its old partition as well.
    """
    markers = spark.createDataFrame(
        [(hour,) for hour in sorted(set(hours))], T.StructType([T.StructField("hour_start", T.TimestampNTZType())])
    )
    rows = hour_rows(spark, logs, songs, hours).unionByName(markers, allowMissingColumns=True)
    # Rebalancing on the hour lets adaptive execution split a busy hour and merge quiet ones.
    (
        rows.hint("rebalance", "hour_start")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("hour_start")
        .parquet(target, compression=COMPRESSION)
    )


def read_hourly_fact(spark: SparkSession, target: str) -> DataFrame:
    """The stored plays, without the marker row of each hour."""
    stored = spark.read.schema(HOURLY_FACT).parquet(target).filter("start_time IS NOT NULL")
    return stored.select(*[f.name for f in HOURLY_FACT.fields])


def request_waves(requests: Iterable[tuple[int, dt.datetime]]) -> list[list[dt.datetime]]:
    """Group requests, already in request order, so that the n-th request of an hour is in the n-th wave.

    Hours do not depend on each other, so applying each wave as one write of
    its distinct partitions gives every hour its own requests in their order.
    """
    waves: list[list[dt.datetime]] = []
    times: dict[dt.datetime, int] = {}
    for _, hour in requests:
        wave = times.get(hour, 0)
        times[hour] = wave + 1
        if wave == len(waves):
            waves.append([])
        waves[wave].append(hour)
    return waves


def replay_requests(
    spark: SparkSession, logs: DataFrame, songs: DataFrame, target: str, requests: Sequence[tuple[int, dt.datetime]]
) -> int:
    """Apply all hourly load requests (run id, hour); returns the number of writes."""
    waves = request_waves(requests)
    for wave in waves:
        replace_hours(spark, logs, songs, target, wave)
    return len(waves)
