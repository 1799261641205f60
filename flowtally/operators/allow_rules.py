"""Firewall allow rules: the fewest address blocks that hold exactly the sources seen.

An address belongs to the largest aligned block that lies within its run of
consecutive sources. Runs are found within each 65,536 addresses, so a service
used from everywhere is spread over many tasks; stretches that are full are
then joined to larger blocks in the same way, one row for each.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowtally.functions.ipv4 import long_to_ipv4

SERVICE = ["dst", "dport"]
# Address bits of one stretch.
BITS = 16


def _size(level: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), level)


def _covered(rows: DataFrame) -> DataFrame:
    """Sum ``rows`` (service, ``at``, ``sources``, ``total_volume``) by the blocks that cover the places ``at``; a block has 2 ** ``level`` places."""
    stretch = F.shiftright("at", BITS)
    in_order = Window.partitionBy(*SERVICE, "_stretch").orderBy("at")
    runs = rows.withColumn("_stretch", stretch).withColumn("_run", F.col("at") - F.row_number().over(in_order))
    run = Window.partitionBy(*SERVICE, "_stretch", "_run")
    bounded = runs.withColumns({"_first": F.min("at").over(run), "_last": F.max("at").over(run)})

    def fits(level: Column) -> Column:
        begin = F.col("at") - F.pmod(F.col("at"), _size(level))
        return (begin >= F.col("_first")) & (begin + _size(level) - 1 <= F.col("_last"))

    level = F.array_max(F.filter(F.sequence(F.lit(0), F.lit(BITS)), fits))
    return bounded.withColumn("level", level).withColumn("at", F.col("at") - F.pmod(F.col("at"), _size(F.col("level")))).groupBy(
        *SERVICE, "level", "at"
    ).agg(F.sum("sources").alias("sources"), F.sum("total_volume").alias("total_volume"))


def allow_rules(flows: DataFrame) -> DataFrame:
    """``dst``, ``dport``, ``source_block``, its ``sources`` and their ``total_volume``; blocks of a service never overlap."""
    used = flows.groupBy(*SERVICE, F.col("src_int").alias("at")).agg(F.sum("total_volume").alias("total_volume"))
    blocks = _covered(used.withColumn("sources", F.lit(1).cast("bigint")))
    full = _covered(blocks.where(F.col("level") == BITS).drop("level").withColumn("at", F.shiftright("at", BITS)))
    joined = full.withColumns({"level": F.col("level") + BITS, "at": F.shiftleft("at", BITS)})
    text = F.concat(long_to_ipv4(F.col("at")), F.lit("/"), (32 - F.col("level")).cast("string"))
    return blocks.where(F.col("level") < BITS).unionByName(joined).select(*SERVICE, text.alias("source_block"), "sources", "total_volume")
