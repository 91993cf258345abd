"""Surrogate keys.

* :func:`unique_ids` - distinct 64-bit ids with gaps, no shuffle.
* :func:`with_identity` - a dense identity column (start, start+1, ...), as a
  warehouse ``IDENTITY(0,1)`` column gives, computed without a global sort.

A global ``row_number()`` would pull every row through one task. Instead the
input is stored as compressed Parquet files (which fixes each row's place), the
rows of each file are counted, the small table of these counts (one row per
file) is turned into running offsets, and every row gets its file's offset plus
its position in the file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from encore.session import new_run_dir

_POSITION_BITS = 33  # monotonically_increasing_id keeps the row position in the low 33 bits


def unique_ids(df: DataFrame, name: str) -> DataFrame:
    """Add a bigint column distinct across rows; values depend on partitioning."""
    return df.withColumn(name, F.monotonically_increasing_id())


def with_identity(df: DataFrame, name: str, start: int = 0, checkpointed: bool = False, stored: bool = False) -> DataFrame:
    """Add ``name`` numbering the rows exactly ``start`` .. ``start + n - 1``.

    Which row gets which number is open, but sorted rows are numbered in their order.
    The input is stored first so the counting pass and the numbering pass see each row
    at the same place; pass ``stored=True`` when ``df`` only selects columns of whole
    Parquet files that stay as they are, and ``checkpointed=True`` when it is a checkpoint.
    """
    if checkpointed:
        tagged = df.withColumn("_part", F.spark_partition_id()).withColumn("_mono", F.monotonically_increasing_id())
        tagged = tagged.withColumn("_position", F.col("_mono") - F.shiftleft(F.col("_part").cast("long"), _POSITION_BITS)).drop("_mono")
    else:
        if not stored:
            path = new_run_dir(df.sparkSession, "numbered")
            df.write.mode("errorifexists").parquet(path, compression="zstd")
            df = df.sparkSession.read.schema(df.schema).parquet(path)
        tagged = df.withColumns({"_part": F.col("_metadata.file_path"), "_position": F.col("_metadata.row_index")})
    counts = tagged.groupBy("_part").agg((F.max("_position") + 1).alias("_n"))
    # One row per partition or file: a window over this tiny table is cheap.
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_offset"),
    ).fillna(0, subset=["_offset"])
    numbered = tagged.join(F.broadcast(offsets), "_part").withColumn(
        name, F.lit(start).cast("long") + F.col("_offset") + F.col("_position")
    )
    return numbered.drop("_part", "_position", "_offset")
