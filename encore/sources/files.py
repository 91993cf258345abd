"""Reading landed JSON files straight from storage.

The lake profile reads the song and log files with schemas inferred from the
values; the typed profiles read them with explicit staging schemas (inference
costs an extra pass over the data and types a quoted number as text).
Prefix reads take every file at any depth below the prefix.
"""

from __future__ import annotations

from operator import itemgetter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from encore.sources.tables import LOG_KEYS, STAGING_SONGS


def read_json_files(
    spark: SparkSession, path: str, schema: T.StructType | None = None, recursive: bool = True, multiline: bool = False,
    mode: str = "PERMISSIVE",
) -> DataFrame:
    """JSON files under ``path`` (a folder, prefix or glob), inferred or with ``schema``.

    ``multiline`` reads one object per file spread over lines, as song files
    sometimes are; otherwise each line is one object.
    """
    reader = spark.read.option("recursiveFileLookup", str(recursive).lower()).option("multiLine", str(multiline).lower())
    reader = reader.option("mode", mode)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def read_lake_sources(spark: SparkSession, log_path: str, song_path: str) -> tuple[DataFrame, DataFrame]:
    """The lake profile's inputs: log lines and whole song files, with types inferred from the values.

    Text that is no JSON object is left out.
    """
    logs = read_json_files(spark, log_path, mode="DROPMALFORMED")
    # Read as text first: a multi-line JSON read hands the list of all files to each of them.
    texts = spark.read.option("recursiveFileLookup", "true").text(song_path, wholetext=True)
    songs = texts.select(F.regexp_replace("value", "^\ufeff", "")).rdd.map(itemgetter(0))
    return logs, spark.read.json(songs, mode="DROPMALFORMED")


def with_all_keys(logs: DataFrame, songs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Inferred log and song rows with exactly the expected columns; keys that no object has give NULL columns."""

    def keyed(rows: DataFrame, keys: list[str]) -> DataFrame:
        return rows.select(*(F.col(k) if k in rows.columns else F.lit(None).cast("string").alias(k) for k in keys))

    return keyed(logs, LOG_KEYS), keyed(songs, STAGING_SONGS.names)
