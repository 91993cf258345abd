"""Matching activity events to catalogue songs.

Three rules are in use, all equi-joins on which NULL never matches:

* ``title`` - song = title; inner in the warehouse profile;
* ``exact`` - song = title, artist = artist_name, length = duration;
* ``rounded`` - as ``exact`` but both lengths rounded to whole seconds first,
  so 150.6 and 151.4 match while 150.4 and 150.6 do not.

None de-duplicates the catalogue: a repeated catalogue record multiplies the
events it matches, exactly as the loads it stands for do.

Scale: the join strategy is left to Catalyst and adaptive execution. The
catalogue side is broadcast only when its measured size is below
``spark.sql.autoBroadcastJoinThreshold`` (checked at plan time and again at run
time by AQE); otherwise both sides shuffle on the join keys and AQE splits a
hot title (a hit song) across tasks with its skew-join handling.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.functions.numeric import round_whole

RULES = ("title", "exact", "rounded")

# Catalogue columns carried through a match, renamed so they never clash with event columns.
_CATALOGUE_COLUMNS = {
    "song_id": "song_id",
    "artist_id": "artist_id",
    "title": "_cat_title",
    "artist_name": "_cat_artist",
    "duration": "_cat_duration",
}


def _catalogue_side(songs: DataFrame, rule: str) -> DataFrame:
    cols = [F.col(src).alias(dst) for src, dst in _CATALOGUE_COLUMNS.items()]
    side = songs.select(*cols)
    if rule == "rounded":
        side = side.withColumn("_cat_whole", round_whole("_cat_duration"))
    return side


def match_condition(rule: str, song: str = "song", artist: str = "artist", length: str = "length") -> Column:
    """The join condition of a matching rule, over event columns and the catalogue side."""
    if rule not in RULES:
        raise ValueError(f"unknown matching rule {rule!r}; expected one of {RULES}")
    cond = F.col(song) == F.col("_cat_title")
    if rule == "title":
        return cond
    cond = cond & (F.col(artist) == F.col("_cat_artist"))
    if rule == "exact":
        return cond & (F.col(length) == F.col("_cat_duration"))
    return cond & (F.col("_ev_whole") == F.col("_cat_whole"))


def match_catalogue(
    events: DataFrame,
    songs: DataFrame,
    rule: str,
    how: str = "left",
    song: str = "song",
    artist: str = "artist",
    length: str = "length",
) -> DataFrame:
    """Attach ``song_id`` and ``artist_id`` of matching catalogue records to events.

    ``how`` is ``left`` (unmatched events keep NULL ids) or ``inner`` (unmatched
    events vanish). An event matching k records yields k rows.
    """
    side = _catalogue_side(songs, rule)
    if rule == "rounded":
        events = events.withColumn("_ev_whole", round_whole(length))
    joined = events.join(side, match_condition(rule, song, artist, length), how)
    helpers = [c for c in ("_cat_title", "_cat_artist", "_cat_duration", "_cat_whole", "_ev_whole") if c in joined.columns]
    return joined.drop(*helpers)
