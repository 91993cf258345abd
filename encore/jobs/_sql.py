"""Shared fragments of the SQL (DuckDB dialect) that states what each job returns; tests run it beside the job.

The fragments restate the staging rules once so that each job's SQL reads as
the definition of what the job returns.
"""

# Text columns of a log record and of a staged catalogue record.
LOG_TEXT = ["artist", "auth", "firstName", "gender", "lastName", "level", "location",
            "method", "page", "song", "userAgent", "userId"]
SONG_TEXT = ["song_id", "title", "artist_id", "artist_name", "artist_location"]
SONG_TEXT_ALL = SONG_TEXT + ["file_name"]


def over_width(cols, width=256, prefix=""):
    return "(" + " OR ".join(f"coalesce(strlen({prefix}{c}) > {width}, false)" for c in cols) + ")"


# Trimmed all-digit user id as an integer, else NULL.
USER_ID = "CASE WHEN regexp_full_match(trim(userId, ' '), '[0-9]+') THEN TRY_CAST(trim(userId, ' ') AS INTEGER) END"

# A log row whose user id text is neither empty nor an integer.
BAD_USER = f"coalesce(trim(userId, ' ') <> '' AND ({USER_ID}) IS NULL, false)"

# Log rows that the typed profiles stage, with the integer user id.
STAGED_EVENTS = f"""
SELECT artist, auth, firstName, gender, itemInSession, lastName, length, level, location, method, page,
       registration, sessionId, song, status, ts, userAgent, {USER_ID} AS userId
FROM log_events
WHERE NOT {BAD_USER} AND NOT {over_width(LOG_TEXT)}
"""

# Whole-second start time of an epoch-millisecond value.
START_TIME = "make_timestamp((ts // 1000) * 1000000)"

# Catalogue records whose staged text fits the column width.
SONGS_WITHIN_WIDTH = f"SELECT * FROM song_catalogue WHERE NOT {over_width(SONG_TEXT)}"


# Longest whole-character prefix within 256 UTF-8 bytes (a character is at most 4 bytes).
TRUNC = "(SELECT max_by(left({c}, n), n) FROM range(64, 257) t(n) WHERE strlen(left({c}, n)) <= 256)"


def _clean(c):
    return (
        f"CASE WHEN {c} = '' THEN NULL "
        f"WHEN regexp_full_match({c}, '[ \\t\\n\\x0B\\f\\r]+') THEN NULL "
        f"WHEN strlen({c}) > 256 THEN {TRUNC.format(c=c)} ELSE {c} END"
    )


# The warehouse staging of the catalogue: blanks to NULL, text cut to 256 bytes.
CLEAN_SONGS = (
    "SELECT "
    + ", ".join(f"{_clean(c)} AS {c}" for c in SONG_TEXT_ALL)
    + ", artist_latitude, artist_longitude, year, duration, num_songs FROM song_catalogue"
)
