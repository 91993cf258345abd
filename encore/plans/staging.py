"""Staging rules shared by the typed profiles.

A log row is a *reject* of the typed loads when its user id text, trimmed of
spaces, is neither empty nor an all-digit integer, or when any of its text
values is longer than the 256-byte column width. The hourly profile also
rejects catalogue records with over-long text; the warehouse profile instead
cleans catalogue text (blanks to NULL, long text cut to width).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from encore.functions.ids import is_bad_user_id, user_id
from encore.functions.text import TEXT_WIDTH_BYTES, any_over_width, clean_catalogue_text
from encore.sources.tables import LOG_KEYS, LOG_TEXT_COLUMNS, PLAY_PAGE, SONG_TEXT_COLUMNS

# Catalogue text columns that are staged (the source file name is not).
STAGED_SONG_TEXT = [c for c in SONG_TEXT_COLUMNS if c != "file_name"]


def is_play(page: str | Column = "page") -> Column:
    """A song play: page exactly ``NextSong`` (case and spaces count)."""
    page = F.col(page) if isinstance(page, str) else page
    return page == F.lit(PLAY_PAGE)


def log_reject_reason(width: int = TEXT_WIDTH_BYTES) -> Column:
    """Why a raw log row cannot be staged, or NULL when it can."""
    return (
        F.when(is_bad_user_id("userId"), F.lit("userId is not an integer"))
        .when(any_over_width(LOG_TEXT_COLUMNS, width), F.lit(f"text longer than {width} bytes"))
    )


def stage_events(logs: DataFrame, width: int = TEXT_WIDTH_BYTES, keep: list[str] | None = None) -> DataFrame:
    """Typed log staging rows (the 18 keys, ``userId`` as an integer), rejects left out.

    ``keep`` names extra source columns to carry along (such as the log file).
    """
    typed = logs.filter(log_reject_reason(width).isNull())
    return typed.select(
        *[user_id("userId").alias("userId") if k == "userId" else F.col(k) for k in LOG_KEYS], *(keep or [])
    )


def log_rejects(logs: DataFrame, width: int = TEXT_WIDTH_BYTES) -> DataFrame:
    """Raw log rows that cannot be staged, with the file they came from and the reason."""
    cols = [c for c in logs.columns]
    return logs.withColumn("reason", log_reject_reason(width)).filter(F.col("reason").isNotNull()).select(*cols, "reason")


def analytic_user_id(c: str = "userId") -> Column:
    """User id for analytics: the trimmed all-digit id, else no user."""
    return user_id(c)


def songs_within_width(songs: DataFrame, width: int = TEXT_WIDTH_BYTES) -> DataFrame:
    """Catalogue records whose staged text all fits the column width."""
    return songs.filter(~any_over_width([c for c in STAGED_SONG_TEXT if c in songs.columns], width))


def clean_songs(songs: DataFrame, width: int = TEXT_WIDTH_BYTES) -> DataFrame:
    """Warehouse staging of the catalogue: blanks to NULL and text cut to width in every text column."""
    return songs.select(
        *[clean_catalogue_text(c, width).alias(c) if c in SONG_TEXT_COLUMNS else F.col(c) for c in songs.columns]
    )


def as_json_inferred(df: DataFrame) -> DataFrame:
    """Widen integer columns to bigint, the types JSON schema inference produces."""
    return df.select(
        *[
            F.col(f.name).cast("bigint").alias(f.name)
            if isinstance(f.dataType, (T.IntegerType, T.ShortType, T.ByteType))
            else F.col(f.name)
            for f in df.schema
        ]
    )
