"""Jobs over the catalogue's deliveries and over plays that happen together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from encore.jobs._sql import USER_ID
from encore.jobs.star import FACT_HOURLY_SQL
from encore.operators.tables import TableSet
from encore.plans import catalogue, hourly, together
from encore.session import new_run_dir
from encore.sources.tables import CATALOGUE_DELIVERIES, read_logs, read_songs, read_table


def artist_location_history(spark: SparkSession, folder: str) -> DataFrame:
    """Each artist's locations as validity intervals across the catalogue's deliveries."""
    return catalogue.artist_location_history(read_table(spark, folder, CATALOGUE_DELIVERIES))


def plays_by_artist_location(spark: SparkSession, folder: str) -> DataFrame:
    """Plays by where the artist lived when the song was played."""
    fact = hourly.fact_hourly(read_logs(spark, folder), read_songs(spark, folder))
    return catalogue.plays_by_artist_location(fact, artist_location_history(spark, folder))


def catalogue_delivery_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Every delivery merged in turn into one stored songs table; what each added and changed."""
    tables = TableSet(spark, new_run_dir(spark, "deliveries"))
    report = catalogue.merge_deliveries(tables, read_table(spark, folder, CATALOGUE_DELIVERIES))
    return spark.createDataFrame(
        report,
        "delivered_at timestamp_ntz, records bigint, inserted bigint, changed bigint, unchanged bigint, songs_total bigint",
    )


def catalogue_link_table(spark: SparkSession, folder: str) -> DataFrame:
    """Each played song, as logged, linked to at most one catalogue song, forgiving case, spaces and length."""
    return catalogue.catalogue_links(read_logs(spark, folder), read_songs(spark, folder))


def peak_concurrent_plays(spark: SparkSession, folder: str) -> DataFrame:
    """Each day's largest number of songs playing at the same moment, and when it was reached."""
    return together.peak_concurrent_plays(read_logs(spark, folder))


def songs_played_together(spark: SparkSession, folder: str) -> DataFrame:
    """For each song, the ten songs most often played in the same sessions."""
    return together.songs_played_together(read_logs(spark, folder))


ARTIST_LOCATION_HISTORY_SQL = r"""
WITH votes AS (
  SELECT artist_id, delivered_at, artist_location AS location, count(DISTINCT song_id) AS n FROM catalogue_deliveries
  WHERE regexp_matches(artist_location, '[^ \t\n\x0B\f\r]') GROUP BY ALL
), chosen AS (
  SELECT artist_id, delivered_at, location FROM votes
  QUALIFY row_number() OVER (PARTITION BY artist_id, delivered_at ORDER BY n DESC, location) = 1
), spells AS (
  SELECT * FROM chosen
  QUALIFY lag(location) OVER (PARTITION BY artist_id ORDER BY delivered_at) IS DISTINCT FROM location
)
SELECT artist_id, location, delivered_at AS valid_from,
       lead(delivered_at) OVER (PARTITION BY artist_id ORDER BY delivered_at) AS valid_to, valid_to IS NULL AS is_current
FROM spells
"""

PLAYS_BY_ARTIST_LOCATION_SQL = f"""
SELECT h.location, count(*) AS plays, count(DISTINCT f.artist_id) AS artists, count(DISTINCT f.user_id) AS listeners
FROM ({FACT_HOURLY_SQL}) f LEFT JOIN ({ARTIST_LOCATION_HISTORY_SQL}) h
  ON f.artist_id = h.artist_id AND h.valid_from <= f.start_time AND (h.valid_to IS NULL OR f.start_time < h.valid_to)
WHERE f.artist_id IS NOT NULL GROUP BY h.location
"""

CATALOGUE_DELIVERY_MERGE_SQL = """
WITH latest AS (
  SELECT delivered_at, song_id, title, artist_id, year, duration FROM catalogue_deliveries
  QUALIFY row_number() OVER (PARTITION BY delivered_at, song_id
    ORDER BY file_name DESC, title DESC, artist_id DESC, year DESC, duration DESC) = 1
), compared AS (
  SELECT delivered_at, lag(delivered_at) OVER w IS NULL AS is_new,
         (title, artist_id, year, duration) IS DISTINCT FROM lag((title, artist_id, year, duration)) OVER w AS differs
  FROM latest WINDOW w AS (PARTITION BY song_id ORDER BY delivered_at)
), did AS (
  SELECT delivered_at, count(*) FILTER (is_new) AS inserted, count(*) FILTER (NOT is_new AND differs) AS changed,
         count(*) FILTER (NOT is_new AND NOT differs) AS unchanged
  FROM compared GROUP BY delivered_at
)
SELECT delivered_at, records, inserted, changed, unchanged,
       CAST(sum(inserted) OVER (ORDER BY delivered_at) AS BIGINT) AS songs_total
FROM did JOIN (SELECT delivered_at, count(*) AS records FROM catalogue_deliveries GROUP BY 1) USING (delivered_at)
"""

CATALOGUE_LINK_TABLE_SQL = """
WITH played AS (SELECT song, artist, length, count(*) AS plays FROM log_events WHERE page = 'NextSong' GROUP BY ALL)
SELECT song, artist, length, s.song_id, s.artist_id, abs(s.duration - length) AS gap_seconds, plays
FROM played LEFT JOIN song_catalogue s ON length IS NOT NULL
  AND lower(nfc_normalize(trim(song))) = lower(nfc_normalize(trim(s.title)))
  AND lower(nfc_normalize(trim(artist))) = lower(nfc_normalize(trim(s.artist_name)))
QUALIFY row_number() OVER (PARTITION BY song, artist, length ORDER BY gap_seconds, s.song_id, s.artist_id) = 1
"""

PEAK_CONCURRENT_PLAYS_SQL = """
WITH plays AS (
  SELECT ts, ts + 1000 * CAST(round(length) AS BIGINT) AS ends FROM (SELECT DISTINCT * FROM log_events)
  WHERE page = 'NextSong' AND round(length) > 0
), days AS (
  SELECT ts - ts % 86400000 AS day, count(*) AS plays FROM plays GROUP BY 1
), changes AS (
  SELECT moment, sum(change) AS change FROM (
    SELECT ts AS moment, 1 AS change FROM plays UNION ALL SELECT ends, -1 FROM plays UNION ALL SELECT day, 0 FROM days)
  GROUP BY moment
), running AS (SELECT moment, moment - moment % 86400000 AS day, sum(change) OVER (ORDER BY moment) AS running FROM changes)
SELECT CAST(make_timestamp(day * 1000) AS DATE) AS play_date, plays, CAST(running AS BIGINT) AS peak,
       make_timestamp(moment * 1000) AS peak_at
FROM running JOIN days USING (day)
QUALIFY row_number() OVER (PARTITION BY day ORDER BY running DESC, moment) = 1
"""

SONGS_PLAYED_TOGETHER_SQL = f"""
WITH heard AS (
  SELECT DISTINCT user_id, sessionId, song, artist FROM (SELECT *, {USER_ID} AS user_id FROM log_events)
  WHERE page = 'NextSong' AND user_id IS NOT NULL AND sessionId IS NOT NULL AND song IS NOT NULL AND artist IS NOT NULL
), sizes AS (SELECT song, artist, count(*) AS sessions FROM heard GROUP BY ALL),
pairs AS (
  SELECT a.song, a.artist, b.song AS other_song, b.artist AS other_artist, count(*) AS shared_sessions
  FROM heard a JOIN heard b USING (user_id, sessionId) WHERE (a.song, a.artist) <> (b.song, b.artist) GROUP BY ALL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY song, artist ORDER BY shared_sessions DESC, other_song, other_artist) AS n
  FROM pairs
)
SELECT song, artist, other_song, other_artist, CAST(n AS INTEGER) AS position, shared_sessions,
       shared_sessions / sessions AS share
FROM ranked JOIN sizes USING (song, artist) WHERE n <= 10
"""
