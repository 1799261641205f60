"""Ranks and top-k over DataFrames without pulling a whole table into one task.

``top_k`` keeps the k best rows with Spark's distributed take-ordered (each
partition keeps its k best, the driver merges k x partitions rows) and numbers
only those. ``global_rank`` numbers every row of a large table: a range-
partitioned sort, a row count per sorted partition (one row per partition),
and a running offset added to the position inside each partition; the
sorted rows are checkpointed once so both passes see the same partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowtally.session import ensure_checkpoint_dir


def top_k(df: DataFrame, order: list[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The ``k`` first rows in ``order`` (a total order), numbered from 1."""
    best = df.orderBy(*order).limit(k)
    return best.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def global_rank(df: DataFrame, order: list[Column], rank_col: str = "rank") -> DataFrame:
    """Number all rows of ``df`` by ``order`` (a total order), from 1."""
    ordered = df.repartitionByRange(*order).sortWithinPartitions(*order)
    # Store each row's sorted partition and position once, so the counts and
    # the numbering below read the same values whatever the later layout.
    ensure_checkpoint_dir(df.sparkSession)
    tagged = ordered.withColumns(
        {"_part": F.spark_partition_id(), "_pos": F.monotonically_increasing_id()}
    ).checkpoint()
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    within = Window.partitionBy("_part").orderBy("_pos")
    return (
        tagged.join(F.broadcast(offsets.select("_part", "_offset")), "_part")
        .withColumn(rank_col, F.col("_offset") + F.row_number().over(within))
        .drop("_part", "_pos", "_offset")
    )
