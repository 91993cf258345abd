"""Analytics jobs over the activity log and catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from encore.jobs._sql import START_TIME, USER_ID
from encore.operators.target import Target
from encore.plans import audience, delivery, listening, models, sessions
from encore.session import new_run_dir
from encore.sources.tables import read_logs, read_songs


def top_songs_by_plays(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most played catalogue songs (whole-second matches), ties included."""
    return listening.top_songs(read_logs(spark, folder), read_songs(spark, folder), k=10)


def top_artists_by_plays(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most played artists (whole-second matches), ties included."""
    return listening.top_artists(read_logs(spark, folder), read_songs(spark, folder), k=10)


def plays_by_hour_weekday(spark: SparkSession, folder: str) -> DataFrame:
    """Plays and listeners per weekday and hour of day (UTC)."""
    return listening.plays_by_hour_weekday(read_logs(spark, folder))


def daily_active_users(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC date: active, listening and paying users, and all events."""
    return listening.daily_active_users(read_logs(spark, folder))


def level_mix_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC date: free, paid and other plays with the paid share."""
    return listening.level_mix_by_day(read_logs(spark, folder))


def catalogue_match_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC date: plays and how many the title, exact and whole-second rules link to the catalogue."""
    return listening.catalogue_match_rate(read_logs(spark, folder), read_songs(spark, folder))


def plays_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Plays and listeners by year, month and level with subtotals."""
    return listening.plays_rollup(read_logs(spark, folder))


def approx_daily_listeners(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC date, an estimate of distinct listeners within a small relative error."""
    return listening.approx_daily_listeners(read_logs(spark, folder))


def users_level_history(spark: SparkSession, folder: str) -> DataFrame:
    """Each user's level history as validity intervals, one row per spell at a level."""
    return audience.level_history(read_logs(spark, folder))


def users_upsert(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Merge every day's playing users into the users table stored at ``target``, keyed by id."""
    stored = Target(spark, target or new_run_dir(spark, "users"), {"users": audience.USERS_BY_ID})
    audience.upsert_users(stored, read_logs(spark, folder))
    return stored.table("users")


def free_to_paid_conversions(spark: SparkSession, folder: str) -> DataFrame:
    """Users who moved from free to paid: first conversion, free plays before it, days taken."""
    return audience.conversions(read_logs(spark, folder))


def churned_users(spark: SparkSession, folder: str) -> DataFrame:
    """Users who cancelled: first cancellation, level then, plays before it and days since registration."""
    return audience.cancellations(read_logs(spark, folder))


def session_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per (user, logged session number): span, events, plays and distinct songs."""
    return sessions.session_summary(read_logs(spark, folder))


def session_gap_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Sessions rebuilt from event times with a 30-minute inactivity gap."""
    return sessions.gap_sessions(read_logs(spark, folder))


def identity_stitching(spark: SparkSession, folder: str) -> DataFrame:
    """Users linked, transitively, by shared session numbers: group id and size per user."""
    return sessions.identity_groups(read_logs(spark, folder))


def approx_session_length_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Per level of a session's first play: session count and approximate p50/p90/p99 plays per session."""
    return sessions.session_length_quantiles(read_logs(spark, folder))


def late_file_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per log file: rows, rows from earlier days, how many days late, and the time span."""
    return delivery.late_file_audit(read_logs(spark, folder))


_PLAYS = f"SELECT *, {USER_ID} AS user_id, {START_TIME} AS start_time FROM log_events WHERE page = 'NextSong'"

TOP_SONGS_BY_PLAYS_SQL = f"""
WITH per_play AS (
  SELECT DISTINCT rowid_key, song_id, user_id FROM (
    SELECT p.k AS rowid_key, p.user_id, s.song_id
    FROM (SELECT *, row_number() OVER () AS k FROM ({_PLAYS})) p JOIN song_catalogue s
      ON p.song = s.title AND p.artist = s.artist_name AND round(p.length) = round(s.duration))
), agg AS (
  SELECT song_id, count(*) AS plays, count(DISTINCT user_id) AS listeners FROM per_play GROUP BY song_id
)
SELECT song_id, plays, listeners, CAST(rank AS INTEGER) AS rank FROM (
  SELECT *, rank() OVER (ORDER BY plays DESC) AS rank FROM agg) WHERE rank <= 10
"""

TOP_ARTISTS_BY_PLAYS_SQL = f"""
WITH matched AS (
  SELECT p.k, p.user_id, s.song_id, s.artist_id
  FROM (SELECT *, row_number() OVER () AS k FROM ({_PLAYS})) p JOIN song_catalogue s
    ON p.song = s.title AND p.artist = s.artist_name AND round(p.length) = round(s.duration)
), agg AS (
  SELECT artist_id, count(DISTINCT k) AS plays, count(DISTINCT song_id) AS songs,
         count(DISTINCT user_id) AS listeners FROM matched GROUP BY artist_id
)
SELECT artist_id, plays, songs, listeners, CAST(rank AS INTEGER) AS rank FROM (
  SELECT *, rank() OVER (ORDER BY plays DESC) AS rank FROM agg) WHERE rank <= 10
"""

PLAYS_BY_HOUR_WEEKDAY_SQL = f"""
SELECT CAST(dayofweek(start_time) AS INTEGER) AS weekday, CAST(hour(start_time) AS INTEGER) AS hour,
       count(*) AS plays, count(DISTINCT user_id) AS listeners
FROM ({_PLAYS}) GROUP BY 1, 2
"""

DAILY_ACTIVE_USERS_SQL = f"""
SELECT CAST({START_TIME} AS DATE) AS event_date,
       count(DISTINCT {USER_ID}) AS active_users,
       count(DISTINCT CASE WHEN page = 'NextSong' THEN {USER_ID} END) AS listening_users,
       count(DISTINCT CASE WHEN level = 'paid' THEN {USER_ID} END) AS paid_users,
       count(*) AS events
FROM log_events GROUP BY 1
"""

LEVEL_MIX_BY_DAY_SQL = f"""
SELECT event_date, free_plays, paid_plays, other_plays,
       CASE WHEN free_plays + paid_plays > 0 THEN paid_plays / (free_plays + paid_plays) END AS paid_share
FROM (SELECT CAST(start_time AS DATE) AS event_date,
             count(*) FILTER (WHERE level = 'free') AS free_plays,
             count(*) FILTER (WHERE level = 'paid') AS paid_plays,
             count(*) FILTER (WHERE level IS NULL OR level NOT IN ('free', 'paid')) AS other_plays
      FROM ({_PLAYS}) GROUP BY 1)
"""

CATALOGUE_MATCH_RATE_SQL = f"""
SELECT CAST(start_time AS DATE) AS event_date, count(*) AS plays,
  count(*) FILTER (WHERE EXISTS (SELECT 1 FROM song_catalogue s WHERE s.title = p.song)) AS title_matched,
  count(*) FILTER (WHERE EXISTS (SELECT 1 FROM song_catalogue s WHERE s.title = p.song
                   AND s.artist_name = p.artist AND s.duration = p.length)) AS exact_matched,
  count(*) FILTER (WHERE EXISTS (SELECT 1 FROM song_catalogue s WHERE s.title = p.song
                   AND s.artist_name = p.artist AND round(s.duration) = round(p.length))) AS rounded_matched
FROM ({_PLAYS}) p GROUP BY 1
"""

PLAYS_ROLLUP_SQL = f"""
SELECT year, month, level, CAST(grouping(level) + grouping(month) + grouping(year) AS INTEGER) AS grouping_level,
       count(*) AS plays, count(DISTINCT user_id) AS listeners
FROM (SELECT CAST(year(start_time) AS INTEGER) AS year, CAST(month(start_time) AS INTEGER) AS month, level, user_id
      FROM ({_PLAYS}))
GROUP BY ROLLUP (year, month, level)
"""

LATE_FILE_AUDIT_SQL = f"""
SELECT log_file, file_date, count(*) AS rows, count(*) FILTER (WHERE d < file_date) AS late_rows,
       CAST(coalesce(date_diff('day', min(d) FILTER (WHERE d < file_date), file_date), 0) AS INTEGER) AS max_days_late,
       make_timestamp(min(ts) * 1000) AS first_at, make_timestamp(max(ts) * 1000) AS last_at
FROM (SELECT log_file, ts, CAST({START_TIME} AS DATE) AS d,
             TRY_CAST(regexp_extract(log_file, '(\\d{{4}}-\\d{{2}}-\\d{{2}})-events', 1) AS DATE) AS file_date
      FROM log_events)
GROUP BY log_file, file_date
"""

_USER_EVENTS = f"SELECT *, {USER_ID} AS user_id FROM log_events WHERE ({USER_ID}) IS NOT NULL"

SESSION_SUMMARY_SQL = f"""
SELECT user_id, sessionId AS session_id, make_timestamp(min(ts) * 1000) AS first_at,
       make_timestamp(max(ts) * 1000) AS last_at, count(*) AS events,
       count(*) FILTER (WHERE page = 'NextSong') AS plays,
       count(DISTINCT CASE WHEN page = 'NextSong' THEN song END) AS distinct_songs,
       (max(ts) - min(ts)) / 1000.0 AS seconds
FROM (SELECT DISTINCT * FROM log_events) e, LATERAL (SELECT {USER_ID} AS user_id)
WHERE user_id IS NOT NULL AND sessionId IS NOT NULL
GROUP BY user_id, sessionId
"""

SESSION_GAP_WINDOWS_SQL = f"""
WITH e AS (
  SELECT user_id, ts, page, sessionId FROM (SELECT DISTINCT * FROM log_events) r, LATERAL (SELECT {USER_ID} AS user_id)
  WHERE user_id IS NOT NULL
), m AS (
  SELECT *, CASE WHEN lag(ts) OVER (PARTITION BY user_id ORDER BY ts) IS NULL
                   OR ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts) > 1800000 THEN 1 ELSE 0 END AS s
  FROM e
), g AS (
  SELECT *, sum(s) OVER (PARTITION BY user_id ORDER BY ts ROWS UNBOUNDED PRECEDING) AS sid FROM m
)
SELECT user_id, make_timestamp(min(ts) * 1000) AS started_at, make_timestamp(max(ts) * 1000) AS ended_at,
       count(*) AS events, count(*) FILTER (WHERE page = 'NextSong') AS plays,
       count(DISTINCT sessionId) AS session_numbers
FROM g GROUP BY user_id, sid
"""

USERS_LEVEL_HISTORY_SQL = f"""
WITH e AS (
  SELECT DISTINCT user_id, ts, level FROM ({_USER_EVENTS}) WHERE level IS NOT NULL
), m AS (
  SELECT *, lag(level) OVER (PARTITION BY user_id ORDER BY ts, level) AS prev FROM e
), s AS (
  SELECT user_id, level, ts FROM m WHERE prev IS NULL OR prev <> level
)
SELECT user_id, level, make_timestamp(ts * 1000) AS valid_from,
       make_timestamp(lead(ts) OVER (PARTITION BY user_id ORDER BY ts, level) * 1000) AS valid_to,
       lead(ts) OVER (PARTITION BY user_id ORDER BY ts, level) IS NULL AS is_current
FROM s
"""

USERS_UPSERT_SQL = f"""
SELECT user_id, l.firstName AS first_name, l.lastName AS last_name, l.gender AS gender, l.level AS level,
       make_timestamp(l.ts * 1000) AS updated_at
FROM (SELECT user_id, max({{'ts': ts, 'level': level, 'firstName': firstName, 'lastName': lastName,
                          'gender': gender}}) AS l
      FROM ({_PLAYS}) WHERE user_id IS NOT NULL GROUP BY user_id)
"""

FREE_TO_PAID_CONVERSIONS_SQL = f"""
WITH e AS ({_USER_EVENTS}),
ff AS (SELECT user_id, min(ts) AS first_free FROM e WHERE level = 'free' GROUP BY user_id),
cv AS (SELECT e.user_id, min(e.ts) AS conv, any_value(ff.first_free) AS first_free
       FROM e JOIN ff ON e.user_id = ff.user_id WHERE e.level = 'paid' AND e.ts > ff.first_free GROUP BY e.user_id)
SELECT cv.user_id, make_timestamp(cv.conv * 1000) AS converted_at,
       (SELECT count(*) FROM e WHERE e.user_id = cv.user_id AND e.page = 'NextSong' AND e.level = 'free'
                                 AND e.ts < cv.conv) AS free_plays_before,
       CAST(floor((cv.conv - cv.first_free) / 86400000) AS INTEGER) AS days_to_convert
FROM cv
"""

CHURNED_USERS_SQL = f"""
WITH e AS ({_USER_EVENTS}),
c AS (SELECT user_id, min({{'ts': ts, 'level': level, 'registration': registration}}) AS c
      FROM e WHERE page = 'Cancellation Confirmation' GROUP BY user_id)
SELECT c.user_id, make_timestamp(c.c.ts * 1000) AS cancelled_at, c.c.level AS level_at_cancel,
       (SELECT count(*) FROM e WHERE e.user_id = c.user_id AND e.page = 'NextSong' AND e.ts < c.c.ts) AS plays_before,
       CAST(floor((c.c.ts - c.c.registration) / 86400000) AS INTEGER) AS days_registered
FROM c
"""



def upgrade_propensity(spark: SparkSession, folder: str) -> DataFrame:
    """Per free user: behaviour features, whether they upgraded, and a model's upgrade score."""
    return models.upgrade_propensity(read_logs(spark, folder))


def listener_song_factors(spark: SparkSession, folder: str) -> DataFrame:
    """Per listener: the top ten catalogue songs they have not played, by implicit ALS."""
    return models.listener_song_factors(read_logs(spark, folder), read_songs(spark, folder), k=10)


def weekly_retention_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """Per registration-week cohort and week offset: cohort size, active listeners and retention."""
    return audience.retention_cohorts(read_logs(spark, folder))


def song_play_span(spark: SparkSession, folder: str) -> DataFrame:
    """Per played catalogue song: first and latest play time and the number of days it was played."""
    return listening.song_play_span(read_logs(spark, folder), read_songs(spark, folder))


WEEKLY_RETENTION_COHORTS_SQL = f"""
WITH e AS ({_USER_EVENTS}),
c AS (SELECT user_id, CAST(date_trunc('week', make_timestamp(CAST(min(registration) AS BIGINT) * 1000)) AS DATE) AS cohort_week
      FROM e WHERE registration IS NOT NULL GROUP BY user_id),
s AS (SELECT cohort_week, count(*) AS cohort_users FROM c GROUP BY 1),
a AS (SELECT DISTINCT user_id, CAST(date_trunc('week', make_timestamp(ts * 1000)) AS DATE) AS week FROM e
      WHERE page = 'NextSong'),
w AS (SELECT c.cohort_week, CAST((a.week - c.cohort_week) / 7 AS INTEGER) AS week_offset, count(*) AS active_users
      FROM a JOIN c USING (user_id) GROUP BY 1, 2)
SELECT w.cohort_week, w.week_offset, s.cohort_users, w.active_users, w.active_users / s.cohort_users AS retention
FROM w JOIN s USING (cohort_week)
"""

SONG_PLAY_SPAN_SQL = f"""
SELECT s.song_id, make_timestamp(min(p.ts) * 1000) AS first_played_at, make_timestamp(max(p.ts) * 1000) AS last_played_at,
       count(DISTINCT CAST(p.start_time AS DATE)) AS days_played
FROM ({_PLAYS}) p JOIN (SELECT DISTINCT song_id, title, artist_name, round(duration) AS whole FROM song_catalogue) s
  ON p.song = s.title AND p.artist = s.artist_name AND round(p.length) = s.whole
GROUP BY s.song_id
"""


def device_mix_by_level(spark: SparkSession, folder: str) -> DataFrame:
    """Plays and listeners per client platform (from the user agent) and level."""
    return listening.device_mix_by_level(read_logs(spark, folder))


DEVICE_MIX_BY_LEVEL_SQL = f"""
SELECT CASE WHEN userAgent IS NULL THEN 'Unknown'
            WHEN regexp_matches(p, '^\\((iPhone|iPad|iPod)') THEN 'iOS'
            WHEN regexp_matches(p, '^\\(Windows') THEN 'Windows'
            WHEN regexp_matches(p, '^\\(Macintosh') THEN 'Mac'
            WHEN regexp_matches(p, '^\\(X11') THEN 'Linux'
            WHEN regexp_matches(p, '^\\(Linux; Android') THEN 'Android'
            ELSE 'Other' END AS platform,
       level, count(*) AS plays, count(DISTINCT user_id) AS listeners
FROM (SELECT *, regexp_extract(userAgent, '(\\([^)]*\\))', 1) AS p FROM ({_PLAYS}))
GROUP BY 1, 2
"""


def listening_streaks(spark: SparkSession, folder: str) -> DataFrame:
    """Per listener: longest run of consecutive UTC days with plays, its start, and the run at the log's end."""
    return audience.listening_streaks(read_logs(spark, folder))


LISTENING_STREAKS_SQL = f"""
WITH d AS (SELECT DISTINCT user_id, CAST(start_time AS DATE) AS day FROM ({_PLAYS}) WHERE user_id IS NOT NULL),
r AS (SELECT user_id, min(day) AS s, max(day) AS e FROM (
        SELECT *, day - CAST(row_number() OVER (PARTITION BY user_id ORDER BY day) AS INTEGER) AS island FROM d)
      GROUP BY user_id, island),
last AS (SELECT CAST(make_timestamp(max(ts) * 1000) AS DATE) AS m FROM log_events)
SELECT user_id,
       CAST(max({{'len': e - s + 1, 's': s}}).len AS INTEGER) AS longest_streak_days,
       max({{'len': e - s + 1, 's': s}}).s AS longest_streak_start,
       CAST(coalesce(max(CASE WHEN e = (SELECT m FROM last) THEN e - s + 1 END), 0) AS INTEGER) AS current_streak_days
FROM r GROUP BY user_id
"""
