"""Structured Streaming over landed daily log files.

* :func:`load_new_log_files` - loads every newly arrived log file exactly once
  into the plays fact. The file source remembers which files it has read and
  the file sink commits each micro-batch once, both in the checkpoint, so a
  stopped job restarts where it left off. There is no event-time watermark,
  so late-delivered rows load with their file.
* :func:`count_plays_per_hour` - tumbling one-hour windows of event time with
  a four-day watermark; each window is written once, when the watermark
  passes its end. At the end of the input, the windows still open are read
  from the checkpointed state, so every window appears exactly once.

Both run with ``trigger(availableNow=True)``: everything that has arrived is
processed in bounded micro-batches and the query stops, which suits a job
started by a scheduler.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from encore.functions.clock import epoch, epoch_seconds, start_time
from encore.operators.tables import COMPRESSION
from encore.plans.hourly import fact_from_staged
from encore.plans.staging import is_play, stage_events
from encore.sources.tables import RAW_LOG

WATERMARK = "4 days"
WINDOW = "1 hour"


def read_log_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of log rows from JSON files arriving under ``source``, read with an explicit schema.

    Files are laid out one directory per log file (``log_file=<name>``), so
    each row carries the name of the file it arrived in.
    """
    reader = spark.readStream.schema(RAW_LOG)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.json(source)


def load_new_log_files(
    spark: SparkSession,
    source: str,
    songs: DataFrame,
    target: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> None:
    """Load the log files that arrived since the last run into the plays fact at ``target``.

    Each play is matched to the static catalogue (stream-static left join);
    a play whose song is missing keeps NULL ids. Runs until the files present
    now are loaded, then stops.
    """
    logs = read_log_stream(spark, source, max_files_per_trigger)
    plays = stage_events(logs, keep=["log_file"]).filter(is_play()).withColumn("start_time", start_time("ts"))
    # The catalogue is static during the run: keep it for every micro-batch instead of re-reading it.
    catalogue = songs.persist()
    try:
        fact = fact_from_staged(plays, catalogue, extra=["log_file"])
        query = (
            fact.writeStream.format("parquet")
            .option("compression", COMPRESSION)
            .option("path", target)
            .option("checkpointLocation", checkpoint)
            .outputMode("append")
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()
    finally:
        catalogue.unpersist()


def _ntz(ts_col) -> F.Column:
    """A zone-aware timestamp as the same instant on the zone-less UTC clock."""
    return F.timestamp_add("SECOND", F.unix_seconds(ts_col), epoch())


def count_plays_per_hour(
    spark: SparkSession, source: str, target: str, checkpoint: str, max_files_per_trigger: int | None = None
) -> None:
    """Count plays per event-time hour from the arriving files, each window written once.

    The watermark moves between micro-batches, so rows are only safe from being
    dropped if no batch runs far ahead of files that are still unread. Without
    ``max_files_per_trigger`` all files present form one batch. Set it only where
    files arrive in the order of their days.
    """
    logs = read_log_stream(spark, source, max_files_per_trigger)
    plays = logs.filter(is_play()).withColumn("event_time", F.timestamp_seconds(epoch_seconds("ts")))
    counts = (
        plays.withWatermark("event_time", WATERMARK)
        .groupBy(F.window("event_time", WINDOW))
        .agg(F.count(F.lit(1)).alias("plays"))
        .select(_ntz(F.col("window.start")).alias("window_start"), _ntz(F.col("window.end")).alias("window_end"), "plays")
    )
    query = (
        counts.writeStream.format("parquet")
        .option("path", target)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


HOURLY_COUNTS = T.StructType([
    T.StructField("window_start", T.TimestampNTZType()),
    T.StructField("window_end", T.TimestampNTZType()),
    T.StructField("plays", T.LongType()),
])


def final_hourly_counts(spark: SparkSession, target: str, checkpoint: str) -> DataFrame:
    """All windows at the end of the input: those written by the watermark plus those still in state."""
    emitted = spark.read.schema(HOURLY_COUNTS).parquet(target)
    state = spark.read.format("statestore").load(checkpoint)
    # The state row holds the count's aggregation buffer, a single long field.
    buffer = state.schema["value"].dataType.fields[0].name
    pending = state.select(
        _ntz(F.col("key.window.start")).alias("window_start"),
        _ntz(F.col("key.window.end")).alias("window_end"),
        F.col("value").getField(buffer).alias("plays"),
    )
    return emitted.unionByName(pending)
