"""Whole load jobs of the three profiles.

Each job takes the staged inputs as DataFrames (from a table, from landed
JSON, or from files read with inferred types) and writes its star tables to
a location given by the caller.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from encore.session import new_run_dir
from encore.operators import quality
from encore.operators.tables import TableSet, stored_aside
from encore.operators.target import Target
from encore.plans import hourly, lake, warehouse
from encore.functions.clock import start_time
from encore.functions.ids import user_id
from encore.plans.staging import clean_songs, is_play, log_rejects, songs_within_width, stage_events
from encore.sources.tables import LOG_KEYS, STAGING_EVENTS, STAGING_SONGS

# ---------------------------------------------------------------- table layouts

SONGPLAYS = T.StructType([
    T.StructField("songplay_id", T.StringType()),
    T.StructField("start_time", T.TimestampNTZType()),
    T.StructField("user_id", T.IntegerType()),
    T.StructField("level", T.StringType()),
    T.StructField("song_id", T.StringType()),
    T.StructField("artist_id", T.StringType()),
    T.StructField("session_id", T.IntegerType()),
    T.StructField("location", T.StringType()),
    T.StructField("user_agent", T.StringType()),
])
USERS = T.StructType([
    T.StructField("user_id", T.IntegerType()),
    T.StructField("first_name", T.StringType()),
    T.StructField("last_name", T.StringType()),
    T.StructField("gender", T.StringType()),
    T.StructField("level", T.StringType()),
])
SONGS_WHOLE = T.StructType([
    T.StructField("song_id", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("artist_id", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("duration", T.DecimalType(18, 0)),
])
ARTISTS_WHOLE = T.StructType([
    T.StructField("artist_id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("location", T.StringType()),
    T.StructField("latitude", T.DecimalType(18, 0)),
    T.StructField("longitude", T.DecimalType(18, 0)),
])
TIME_TEXT = T.StructType([
    T.StructField("start_time", T.TimestampNTZType()),
    T.StructField("hour", T.IntegerType()),
    T.StructField("day", T.IntegerType()),
    T.StructField("week", T.IntegerType()),
    T.StructField("month", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("weekday", T.StringType()),
])

# The hourly profile's seven tables, in creation order.
HOURLY_TABLES = {
    "staging_events": STAGING_EVENTS,
    "staging_songs": STAGING_SONGS,
    "songplays": SONGPLAYS,
    "users": USERS,
    "songs": SONGS_WHOLE,
    "artists": ARTISTS_WHOLE,
    "time": TIME_TEXT,
}

SONGPLAY_IDENTITY = T.StructType(
    [T.StructField("songplay_id", T.LongType())] + [f for f in SONGPLAYS.fields if f.name != "songplay_id"]
)
SONGS_DOUBLE = T.StructType(SONGS_WHOLE.fields[:4] + [T.StructField("duration", T.DoubleType())])
ARTISTS_DOUBLE = T.StructType(
    ARTISTS_WHOLE.fields[:3] + [T.StructField("latitude", T.DoubleType()), T.StructField("longitude", T.DoubleType())]
)
TIME_INT = T.StructType(
    [T.StructField(f.name, T.IntegerType() if f.name in ("month", "weekday") else f.dataType) for f in TIME_TEXT.fields]
)
REJECTS = T.StructType(
    [T.StructField(f.name, f.dataType) for f in STAGING_EVENTS.fields if f.name != "userId"]
    + [T.StructField("userId", T.StringType()), T.StructField("log_file", T.StringType()),
       T.StructField("reason", T.StringType())]
)

# The warehouse profile's tables, plus its rejects output.
WAREHOUSE_TABLES = {
    "staging_events": STAGING_EVENTS,
    "staging_songs": STAGING_SONGS,
    "songplay": SONGPLAY_IDENTITY,
    "users": USERS,
    "song": SONGS_DOUBLE,
    "artist": ARTISTS_DOUBLE,
    "time": TIME_INT,
    "rejects": REJECTS,
}


def run_concurrently(*steps: Callable[[], object]) -> list:
    """Run independent Spark actions at the same time from a small thread pool; what each returned.

    Spark schedules the jobs of all threads together, so independent table
    writes share the cluster instead of queueing; the first failure is raised.
    """
    with ThreadPoolExecutor(max_workers=max(1, len(steps))) as pool:
        return [future.result() for future in [pool.submit(step) for step in steps]]


def staged_songs(songs: DataFrame) -> DataFrame:
    """Catalogue rows in the song staging column order."""
    return songs.select(*[F.col(f.name) for f in STAGING_SONGS.fields])


# ---------------------------------------------------------------- hourly profile

class HourlyLoad:
    """One hourly run: create missing tables, replace staging, append the star, check quality."""

    def __init__(self, tables: TableSet):
        self.tables = tables

    def create_tables(self) -> None:
        self.tables.create_if_missing(HOURLY_TABLES)

    def run(
        self, logs: DataFrame, songs: DataFrame, rules: DataFrame | None = None, gate: bool = True
    ) -> DataFrame | None:
        """Run the load from raw log rows and catalogue records; see :meth:`run_staged`."""
        return self.run_staged(stage_events(logs), songs_within_width(songs), rules, gate)

    def run_staged(
        self, events: DataFrame, songs: DataFrame, rules: DataFrame | None = None, gate: bool = True
    ) -> DataFrame | None:
        """Run the load from typed staging rows; returns the quality report when ``rules`` are given.

        ``events`` has the 18 staging columns (``userId`` an integer) and
        ``songs`` the song staging columns, rejects already set aside. Rows
        that would put NULL into songplays' required columns are kept out of
        songplays and written to the ``songplays_quarantine`` table.
        """
        t = self.tables
        self.create_tables()
        run_concurrently(
            lambda: t.replace("staging_events", events.select(*LOG_KEYS)),
            lambda: t.replace("staging_songs", staged_songs(songs)),
        )
        staged_logs = t.table("staging_events")
        staged_cat = t.table("staging_songs")
        plays = staged_logs.filter(is_play()).withColumn("start_time", start_time("ts"))
        # Not stored in between: whether a row is fit to load shows before the catalogue is matched.
        fact = hourly.fact_from_staged(plays, staged_cat)
        good, bad = quality.split_not_null(fact, hourly.REQUIRED_FACT_COLUMNS)
        t.create_if_missing({"songplays_quarantine": T.StructType(SONGPLAYS.fields + [
            T.StructField("violated", T.ArrayType(T.StringType()))])})
        run_concurrently(
            lambda: t.append("songplays_quarantine", bad),
            lambda: t.append("songplays", good),
        )
        # The four dimensions depend only on staging and the stored fact: load them side by side.
        run_concurrently(
            lambda: t.append("users", hourly.users_hourly_from_staged(staged_logs)),
            lambda: t.append("songs", hourly.songs_hourly(staged_cat)),
            lambda: t.append("artists", hourly.artists_hourly(staged_cat)),
            lambda: t.append("time", hourly.time_hourly(t.table("songplays"))),
        )
        if rules is None:
            return None
        report = self.check(rules)
        if gate:
            quality.enforce(report)
        return report

    def check(self, rules: DataFrame) -> DataFrame:
        """Evaluate the scalar SQL checks with this run's tables as the current database, and store the report."""
        spark = self.tables.spark
        previous = spark.catalog.currentDatabase()
        spark.catalog.setCurrentDatabase(self.tables.database)
        try:
            # Stored first, so the report outlives a run that fails on it.
            path = new_run_dir(spark, "quality-report")
            quality.run_checks(spark, rules).write.parquet(path)
            return spark.read.parquet(path)
        finally:
            spark.catalog.setCurrentDatabase(previous)

    def counts(self) -> DataFrame:
        return self.tables.row_counts(list(HOURLY_TABLES))


# ---------------------------------------------------------------- warehouse profile

class WarehouseLoad:
    """Warehouse run: append both sources to staging, then append fact and dimensions in order."""

    def __init__(self, tables: TableSet):
        self.tables = tables
        tables.create_if_missing(WAREHOUSE_TABLES)

    def run(self, logs: DataFrame, songs: DataFrame, paths: Sequence[str] | None = None) -> None:
        """``logs`` holds the raw log keys and ``log_file``; ``paths`` stage them by position.

        With a path list, path i's key fills staging column i whatever its
        name; without one, keys match columns by name.
        """
        t = self.tables
        if paths is not None:
            keys = [p.split("'")[1] if "'" in p else p.lstrip("$.") for p in paths]
            positional = logs.select(*[F.col(f"`{k}`") for k in keys], "log_file")
            logs = positional.toDF(*LOG_KEYS, "log_file")
        # Staging both sources and setting rejects aside are independent; the star loads below keep their order.
        run_concurrently(
            lambda: t.append("rejects", log_rejects(logs).select(*[f.name for f in REJECTS.fields])),
            lambda: t.append("staging_events", stage_events(logs).select(*LOG_KEYS)),
            lambda: t.append("staging_songs", staged_songs(clean_songs(songs))),
        )
        staged_logs = t.table("staging_events")
        staged_cat = t.table("staging_songs")
        # Staging already holds typed, cleaned rows: the builders below re-read it.
        candidates = stored_aside(warehouse.fact_candidates_from_staged(staged_logs, staged_cat))
        quality.require_not_null(candidates, warehouse.FACT_REQUIRED, "songplay")
        t.insert_by_position("songplay", candidates, warehouse.CANDIDATE_COLUMNS, identity="songplay_id", stored=True)
        t.append("users", warehouse.users_from_staged(staged_logs))
        t.append("song", warehouse.songs_from_staged(staged_cat))
        artists = warehouse.artists_from_staged(staged_cat)
        quality.require_not_null(artists, ["artist_id", "name"], "artist")
        t.append("artist", artists)
        t.append("time", warehouse.time_warehouse(t.table("songplay")))

    def counts(self) -> DataFrame:
        return self.tables.row_counts(list(WAREHOUSE_TABLES))


# ---------------------------------------------------------------- lake profile

LAKE_TABLES = ["song_table", "artist_table", "users_table", "time_table", "songplays_table"]


def run_lake_load(
    spark: SparkSession, logs: DataFrame, songs: DataFrame, output: str, plays_by_month: bool = False
) -> Target:
    """Store the five lake tables at ``output``, together and in place of earlier ones.

    Songs are partitioned by year and artist; with ``plays_by_month`` the
    plays and time tables are partitioned by year and month of the play.
    Every table is registered as a temporary view under its name. A run that
    fails at any moment leaves the earlier tables as they were.
    """
    target = Target(spark, output)
    time_rows = lake.time_lake(logs, ordered=not plays_by_month)
    plays = lake.fact_lake(logs, songs)
    months = ["year", "month"] if plays_by_month else []
    if plays_by_month:
        plays = with_play_month(plays)
    with target.load() as load:
        # The five writes are independent: run them side by side.
        run_concurrently(
            lambda: load.write("song_table", lake.songs_lake(songs), True, ["year", "artist_id"], ["song_id"], small_partitions=True),
            lambda: load.write("artist_table", lake.artists_lake(songs), True),
            lambda: load.write("users_table", lake.users_lake(logs), True),
            lambda: load.write("time_table", time_rows, True, months, ["start_time"]),
            lambda: load.write("songplays_table", plays, True, months, ["songplay_id"]),
        )
    target.register_views()
    return target


def erase_users(tables: TableSet, users: DataFrame, id_columns: dict[str, str]) -> DataFrame:
    """Erase every row of ``users`` (one column, user_id) from the stored tables; rows before, erased and after.

    ``id_columns`` names each table's user id column. An id text counts as the
    integer it gives once trimmed; rows without such an id stay. Each table is
    replaced as a whole, so a run that fails leaves readable tables behind.
    After that, the versions that ``tables`` replaced are emptied on storage. Folders that
    another run filled still hold the erased rows, until whoever owns them deletes them.
    """
    # Stored, so that Spark knows how few they are and need not shuffle the tables to find them.
    erased = stored_aside(users.select(F.col("user_id").alias("_erase_id")).distinct())
    report = []
    for table, column in id_columns.items():
        stored = tables.table(table)
        before = stored.count()
        keyed = stored.withColumn("_erase_id", user_id(F.col(column).cast("string")))
        tables.replace(table, keyed.join(erased, "_erase_id", "left_anti").select(*stored.columns))
        tables.empty_replaced(table)
        after = tables.table(table).count()
        report.append((table, before, before - after, after))
    return tables.spark.createDataFrame(
        report, "table_name string, rows_before bigint, rows_erased bigint, rows_after bigint"
    )


def with_play_month(plays: DataFrame) -> DataFrame:
    """Add year and month of the play, taken from the text start time."""
    t = F.to_timestamp_ntz(F.col("start_time"))
    return plays.withColumn("year", F.year(t)).withColumn("month", F.month(t))
