"""Data-quality checks, NOT NULL gates, key audits and table profiles.

Checks are aggregations: only one scalar (or one small report row) per check
reaches the driver, never table rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


class QualityCheckError(RuntimeError):
    """A data-quality rule did not give its expected value."""


class NotNullViolation(RuntimeError):
    """A load would put NULL into a required column; ``rows`` holds the offending rows where they were kept."""

    def __init__(self, message: str, rows: DataFrame | None = None):
        super().__init__(message)
        self.rows = rows


def violated_columns(required: Sequence[str]) -> Column:
    """Array of the names of required columns that are NULL, in the given order."""
    flags = F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in required])
    return F.filter(flags, lambda x: x.isNotNull())


def any_null(required: Sequence[str]) -> Column:
    return reduce(lambda a, b: a | b, [F.col(c).isNull() for c in required], F.lit(False))


def not_null_violations(df: DataFrame, required: Sequence[str]) -> DataFrame:
    """Rows with a NULL in a required column, plus ``violated`` naming those columns."""
    return df.filter(any_null(required)).withColumn("violated", violated_columns(required))


def split_not_null(df: DataFrame, required: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """(rows fit to load, offending rows with ``violated``)."""
    return df.filter(~any_null(required)), not_null_violations(df, required)


def require_not_null(df: DataFrame, required: Sequence[str], table: str) -> None:
    """Fail before writing when any required column would receive NULL."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in required]).first()
    bad = {c: counts[c] for c in required if counts[c]}
    if bad:
        raise NotNullViolation(f"{table}: NULL in required columns {bad}")


def null_key_report(tables: Mapping[str, tuple[DataFrame, str]]) -> DataFrame:
    """One row per table: key column, row count, NULL keys and whether none is NULL."""
    parts = [
        df.agg(
            F.count(F.lit(1)).alias("row_count"),
            F.count_if(F.col(key).isNull()).alias("null_keys"),
        ).select(
            F.lit(name).alias("table_name"),
            F.lit(key).alias("key_column"),
            "row_count",
            "null_keys",
            (F.col("null_keys") == 0).alias("passed"),
        )
        for name, (df, key) in tables.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def duplicate_keys(tables: Mapping[str, tuple[DataFrame, str]]) -> DataFrame:
    """Values of declared primary keys that occur in two or more rows, NULL keys skipped."""
    parts = [
        df.filter(F.col(key).isNotNull())
        .groupBy(F.col(key).cast("string").alias("key_value"))
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .filter(F.col("occurrences") > 1)
        .select(F.lit(name).alias("table_name"), "key_value", "occurrences")
        for name, (df, key) in tables.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def profile_columns(df: DataFrame, table: str) -> DataFrame:
    """One row per column: name, position, Spark SQL type, row count and NULL count.

    All counts come from a single aggregation pass over the table.
    """
    fields = df.schema.fields
    agg = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(F.col(f"`{f.name}`").isNull()).alias(f"_null_{i}") for i, f in enumerate(fields)],
    )
    stacked = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(f.name).alias("column_name"),
                    F.lit(i + 1).alias("position"),
                    F.lit(f.dataType.simpleString()).alias("data_type"),
                    F.col(f"_null_{i}").alias("null_count"),
                )
                for i, f in enumerate(fields)
            ]
        )
    ).alias("c")
    return agg.select(F.col("_rows").alias("row_count"), stacked).select(
        F.lit(table).alias("table_name"),
        "c.column_name",
        "c.position",
        "c.data_type",
        "row_count",
        "c.null_count",
    )


REPORT_SCHEMA = T.StructType([
    T.StructField("rule_id", T.LongType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("check_index", T.IntegerType()),
    T.StructField("observed", T.LongType()),
    T.StructField("expected", T.LongType()),
    T.StructField("passed", T.BooleanType()),
])


def run_checks(spark: SparkSession, rules: DataFrame) -> DataFrame:
    """Evaluate every rule's scalar SQL and compare with its expected value.

    ``rules`` has rule_id, table_name, check_index, test_sql, expected_result;
    it is a small configuration table, so its rows are read on the driver. The
    checks run as one union of scalar queries; the report is returned
    materialised (one row per rule).
    """
    specs = rules.select("rule_id", "table_name", "check_index", "test_sql", "expected_result").collect()
    if not specs:
        return spark.createDataFrame([], REPORT_SCHEMA)
    parts = []
    for r in specs:
        scalar = spark.sql(r["test_sql"])
        observed = scalar.select(F.col(f"`{scalar.columns[0]}`").cast("long").alias("observed")).limit(1)
        # Aggregating the (at most one) first row always yields one row, NULL when empty.
        parts.append(
            observed.agg(F.first("observed").alias("observed")).select(
                F.lit(r["rule_id"]).cast("long").alias("rule_id"),
                F.lit(r["table_name"]).alias("table_name"),
                F.lit(r["check_index"]).cast("int").alias("check_index"),
                "observed",
                F.lit(r["expected_result"]).cast("long").alias("expected"),
            )
        )
    report = reduce(DataFrame.unionByName, parts).select(
        "rule_id", "table_name", "check_index", "observed", "expected",
        F.coalesce(F.col("observed") == F.col("expected"), F.lit(False)).alias("passed"),
    )
    rows = report.collect()
    return spark.createDataFrame(rows, REPORT_SCHEMA)


def enforce(report: DataFrame) -> None:
    """Raise naming the table and check index of the failing rule with the smallest id."""
    failed = report.filter(~F.col("passed")).orderBy("rule_id").limit(1).collect()
    if failed:
        f = failed[0]
        raise QualityCheckError(
            f"data quality check failed: table {f['table_name']} check {f['check_index']} "
            f"(rule {f['rule_id']}): observed {f['observed']}, expected {f['expected']}"
        )
