"""Stored tables: create-if-missing, append, validated replace, positional insert.

A :class:`TableSet` is one database of Parquet tables under a root folder in
the session catalog. Loads are plain Spark SQL table writes:

* ``append`` - ``INSERT INTO`` by position (the hourly and warehouse default);
* ``replace`` - write the new rows to a fresh folder, validate them there,
  then switch the table to that folder, so a load that fails its checks
  leaves the old rows in place;
* ``insert_by_position`` - value i goes to the i-th listed column, cast to the
  column's type, with an omitted identity column generated after the stored
  maximum.

Parquet tables have no transactions, so a replace never overwrites files in
place: the switch to a fully written and validated folder is a single catalog
update, and a plan never overwrites a table it also reads.
"""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from encore.operators.keys import with_identity
from encore.session import new_run_dir


COMPRESSION = "zstd"  # of stored tables: a third smaller than Spark's default


def _ddl(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


class TableSet:
    """A database of Parquet tables stored below ``root``."""

    def __init__(self, spark: SparkSession, root: str, database: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.database = database or f"encore_{uuid.uuid4().hex[:12]}"
        # By table: the folders that replaces have written, and the one in use.
        self._versions: dict[str, list[str]] = {}
        self._current: dict[str, str] = {}
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database}` LOCATION '{self.root}'")

    def name(self, table: str) -> str:
        return f"`{self.database}`.`{table}`"

    def exists(self, table: str) -> bool:
        return self.spark.catalog.tableExists(table, self.database)

    def create_if_missing(self, specs: Mapping[str, T.StructType]) -> None:
        """Create each table that does not exist yet; existing tables and rows are kept.

        Tables are stored at an explicit location below the root, so dropping
        a table from the catalog never deletes its files.
        """
        for table, schema in specs.items():
            self._create(table, schema, f"{self.root}/{table}")

    def _create(self, table: str, schema: T.StructType, location: str) -> None:
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name(table)} ({_ddl(schema)}) USING parquet "
            f"OPTIONS (compression '{COMPRESSION}') LOCATION '{location}'"
        )

    def drop_and_create(self, specs: Mapping[str, T.StructType]) -> None:
        """Drop the tables if present, then create them empty at fresh locations.

        Earlier files stay where they are; the recreated tables start empty.
        """
        for table, schema in specs.items():
            self.spark.sql(f"DROP TABLE IF EXISTS {self.name(table)}")
            self._current.pop(table, None)
            self._create(table, schema, f"{self.root}/{table}-{uuid.uuid4().hex[:8]}")

    def table(self, table: str) -> DataFrame:
        return self.spark.table(self.name(table))

    def columns(self, table: str) -> list[T.StructField]:
        return list(self.table(table).schema.fields)

    def conform(self, table: str, rows: DataFrame) -> DataFrame:
        """Match rows to the table's columns by position and cast them to its types."""
        fields = self.columns(table)
        if len(rows.columns) != len(fields):
            raise ValueError(f"{table}: {len(rows.columns)} values for {len(fields)} columns")
        return rows.select(*[F.col(f"`{src}`").cast(f.dataType).alias(f.name) for src, f in zip(rows.columns, fields)])

    def append(self, table: str, rows: DataFrame) -> None:
        """Append rows by position; the table keeps everything it held."""
        self.conform(table, rows).write.insertInto(self.name(table), overwrite=False)

    def replace(
        self, table: str, rows: DataFrame, validate: Callable[[DataFrame], None] | None = None
    ) -> None:
        """Replace the table's rows with ``rows`` after the written files are found whole.

        The new rows are written once, to a fresh folder. Its files must have the
        table's columns and as many rows as were given, and ``validate`` may refuse
        them too; only then is the table switched to the new folder, a catalog change.
        A load that fails while computing, writing or validating leaves the
        table on its previous rows, and no earlier file is deleted.

        Counting the given rows observes the query. A fitted MLlib model that holds
        the session can no longer be sent to tasks after that.
        """
        conformed = self.conform(table, rows)
        schema = self.table(table).schema
        version = f"{self.root}/{table}-{uuid.uuid4().hex[:12]}"
        self._versions.setdefault(table, []).append(version)
        given = Observation()
        conformed.observe(given, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists").parquet(version, compression=COMPRESSION)
        check_written(self.spark.read.parquet(version), schema, given.get.get("rows", 0))
        written = self.spark.read.schema(schema).parquet(version)
        if validate is not None:
            validate(written)
        self.spark.sql(f"ALTER TABLE {self.name(table)} SET LOCATION '{version}'")
        self._current[table] = version
        self.spark.catalog.refreshTable(f"{self.database}.{table}")

    def empty_replaced(self, table: str) -> None:
        """Remove the rows of a table's replaced versions from storage.

        That reaches the versions that :meth:`replace` of this object wrote, and those of
        replaces that failed. Folders that another run filled are left alone. Queries that
        still read a replaced version fail.
        """
        replaced = [version for version in self._versions.get(table, []) if version != self._current.get(table)]
        for version in replaced:
            self.spark.createDataFrame([], self.table(table).schema).write.mode("overwrite").parquet(version)
            self._versions[table].remove(version)

    def insert_by_position(
        self, table: str, rows: DataFrame, columns: Sequence[str], identity: str | None = None, seed: int = 0,
        stored: bool = False,
    ) -> None:
        """Append rows into the listed columns by position; generate ``identity`` if omitted.

        The identity continues after the stored maximum (``seed`` for an empty
        table), numbering the new rows densely. This assumes one writer at a time.
        Rows that were stored aside already (``stored``) are not stored again for that.
        """
        fields = {f.name: f for f in self.columns(table)}
        if len(rows.columns) != len(columns):
            raise ValueError(f"{table}: {len(rows.columns)} values for {len(columns)} listed columns")
        listed = rows.select(
            *[F.col(f"`{src}`").cast(fields[dst].dataType).alias(dst) for src, dst in zip(rows.columns, columns)]
        )
        if identity is not None and identity not in columns:
            stored_max = self.table(table).agg(F.max(identity)).first()[0]
            start = seed if stored_max is None else stored_max + 1
            listed = with_identity(listed, identity, start=start, stored=stored)
        missing = [n for n in fields if n not in listed.columns]
        for n in missing:
            listed = listed.withColumn(n, F.lit(None).cast(fields[n].dataType))
        listed.select(*fields).write.insertInto(self.name(table), overwrite=False)

    def row_counts(self, tables: Sequence[str]) -> DataFrame:
        """table_name and row_count of each table as stored now (a small materialised report)."""
        parts = [
            self.table(t).agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(t).alias("table_name"), "row_count")
            for t in tables
        ]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return self.spark.createDataFrame(out.collect(), "table_name string, row_count bigint")


def check_written(written: DataFrame, schema: T.StructType, rows: int) -> None:
    """Raise ``ValueError`` unless ``written`` has the names and types of ``schema`` and ``rows`` rows."""
    found, wanted = ([(f.name, f.dataType) for f in fields] for fields in (written.schema, schema))
    if found != wanted:
        raise ValueError(f"written columns {found} are not the table's {wanted}")
    stored = written.count()
    if stored != rows:
        raise ValueError(f"{stored} rows were written of {rows}")


def stored_aside(rows: DataFrame) -> DataFrame:
    """``rows`` written to a fresh folder and read from there, so that several uses compute them once."""
    path = new_run_dir(rows.sparkSession, "aside")
    rows.write.mode("errorifexists").parquet(path, compression=COMPRESSION)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_parquet(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    mode: str = "overwrite",
    spread_by: Sequence[str] = (),
) -> int:
    """Write a Parquet dataset, replacing earlier output by default; how many rows were written.

    Partitioned writes are range-partitioned on the partition columns
    followed by ``spread_by`` (a column that varies within a partition value,
    such as the row's id). Each task then writes a contiguous run of
    partition directories, one file each, and a hot partition value (one
    artist with a third of the rows) is split over several tasks by the
    range bounds, which are sampled over the whole key.
    """
    if partition_by:
        tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        df = df.repartitionByRange(tasks, *partition_by, *spread_by)
    written = Observation()
    writer = df.observe(written, F.count(F.lit(1)).alias("rows")).write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path, compression=COMPRESSION)
    return written.get.get("rows", 0)


def write_small_partitions(df: DataFrame, path: str, partition_by: Sequence[str], spread_by: Sequence[str] = ()) -> int:
    """Write a new Parquet dataset of very many, mostly tiny partitions; how many rows were written.

    The folders, files and values are those of :func:`write_parquet`. In a folder of
    the file system, Hadoop starts a command for each file and each folder to set its mode,
    which takes far longer than writing a few rows. There, the tasks write their files
    through Arrow. Any other storage is written by Spark.
    """
    spark = df.sparkSession
    # Makes the folder, or fails if there is one.
    df.limit(0).write.mode("errorifexists").partitionBy(*partition_by).parquet(path, compression=COMPRESSION)
    folder = _local_folder(path)
    if folder is None:
        return write_parquet(df, path, partition_by, "overwrite", spread_by)
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    names = [f"_part{at}" for at in range(len(partition_by))]
    data = [c for c in df.columns if c not in partition_by]
    rows = df.repartitionByRange(tasks, *partition_by, *spread_by).select(
        *(F.col(f"`{c}`").cast("string").alias(name) for c, name in zip(partition_by, names)), *(F.col(f"`{c}`") for c in data)
    ).sortWithinPartitions(*names)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A task that is run again has the same rows, and replaces its files.
        file = f"part-{TaskContext.get().partitionId():05d}.parquet"
        yield pa.RecordBatch.from_pydict({"rows": [_write_runs(batches, folder, partition_by, file)]})

    return rows.mapInArrow(write, "rows long").agg(F.sum("rows")).first()[0] or 0


def _write_runs(batches: Iterable[pa.RecordBatch], folder: str, partition_by: Sequence[str], file: str) -> int:
    """Write each run of rows with equal first columns to ``file`` in the folder of its partition; the number of rows."""
    width, count = len(partition_by), 0

    def runs() -> Iterator[tuple[tuple, pa.RecordBatch]]:
        for batch in batches:
            at, data = 0, batch.select(batch.schema.names[width:])
            for values, run in groupby(zip(*(batch.column(i).to_pylist() for i in range(width)))):
                length = sum(1 for _ in run)
                yield values, data.slice(at, length)
                at += length

    for values, parts in groupby(runs(), key=itemgetter(0)):
        part = f"{folder}/{partition_folder(partition_by, values)}"
        os.makedirs(part, exist_ok=True)
        unfinished = f"{part}/.{file}-{uuid.uuid4().hex}"
        _, first = next(parts)
        with pq.ParquetWriter(unfinished, first.schema, compression=COMPRESSION) as writer:
            for rows in chain([first], map(itemgetter(1), parts)):
                writer.write_batch(rows)
                count += rows.num_rows
        os.replace(unfinished, f"{part}/{file}")
    return count


def partition_folder(names: Sequence[str], values: Sequence[str | None]) -> str:
    """The folder in which Spark looks for the rows with these values of its partition columns."""
    def escaped(text: str) -> str:
        return re.sub(r"""[\x01-\x1f"#%'*/:=?\\{\[\]^\x7f]""", lambda found: f"%{ord(found[0]):02X}", text)

    return "/".join(f"{escaped(n)}={escaped(v) if v else '__HIVE_DEFAULT_PARTITION__'}" for n, v in zip(names, values))


def partition_values(levels: int) -> list[Column]:
    """The texts that the folders of a row's file give for its partition columns; a filter on them skips files."""
    def unescaped(text: Column) -> Column:
        return F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))

    folders = "/[^/=]*=([^/]*)" * levels + "/[^/]*$"
    found = [F.regexp_extract(F.col("_metadata.file_path"), folders, level + 1) for level in range(levels)]
    # Escaped once in the folder's name, and again in the file's address.
    return [F.when(text != "__HIVE_DEFAULT_PARTITION__", unescaped(unescaped(text))) for text in found]


def count_partitions(spark: SparkSession, path: str, levels: int) -> int | None:
    """Rows in the files of a dataset with ``levels`` partition columns; nothing unless it is in a folder of the file system.

    The tasks find the files and read their footers through Arrow, which takes far
    less time for each of very many small files than Spark's reader.
    """
    folder = _local_folder(path)
    if folder is None:
        return None
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    found = spark.createDataFrame([(folder,)], "path string")
    for _ in range(levels):
        found = found.mapInArrow(_subfolders, "path string").repartition(tasks, "path")
    return found.mapInArrow(_footer_rows, "rows long").agg(F.sum("rows")).first()[0] or 0


def _local_folder(path: str) -> str | None:
    folder = re.sub("^file:(//)?(?=/)", "", path)
    return folder if os.path.isdir(folder) else None


def _entries(folder: str) -> list[str]:
    """What a folder holds, without the names that Spark skips."""
    return [f"{folder}/{name}" for name in os.listdir(folder) if name[0] not in "._"]


def _subfolders(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for folder in batch.column(0).to_pylist():
            yield pa.RecordBatch.from_pydict({"path": pa.array(_entries(folder), pa.string())})


def _footer_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        files = chain.from_iterable(map(_entries, batch.column(0).to_pylist()))
        yield pa.RecordBatch.from_pydict({"rows": [sum(pq.read_metadata(file).num_rows for file in files)]})
