"""Traffic of every flow by period, in less detail the longer ago it was."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowtally.functions.timecols import MICROS_PER_DAY, utc_date, utc_hour
from flowtally.operators.rollup import no_overflow
from flowtally.schema import FLOW_KEY, VOLUMES

PERIOD_KEY = ["grain", "period_start", *FLOW_KEY]
PERIOD_COLUMNS = [*PERIOD_KEY, *VOLUMES, "windows"]
SINGLE_WINDOWS = timedelta(days=7)
HOURS = timedelta(days=90)


def by_window(rollup: DataFrame) -> DataFrame:
    """Window rollup rows as periods of one window each."""
    return rollup.select(F.lit("window").alias("grain"), F.col("start_ts").alias("period_start"), *FLOW_KEY, *VOLUMES,
                         F.lit(1).cast("bigint").alias("windows"))


def summed(periods: DataFrame) -> DataFrame:
    """One row for each period and flow."""
    sums = periods.groupBy(*PERIOD_KEY).agg(*[F.try_sum(v).alias(v) for v in VOLUMES], F.sum("windows").alias("windows"))
    return sums.select(*PERIOD_KEY, *[no_overflow(F.col(v)).alias(v) for v in VOLUMES], "windows")


def coarsened(periods: DataFrame, midnight: datetime) -> DataFrame:
    """Periods as they are kept at ``midnight``: windows for a week, hours for a quarter, days beyond.

    Both limits fall on a UTC midnight, so an hour lies wholly before or after them and can be
    made part of its day later on.
    """
    start = F.col("period_start")
    grain = F.when(start >= F.lit(midnight - SINGLE_WINDOWS), "window").when(start >= F.lit(midnight - HOURS), "hour").otherwise("day")
    day = F.timestamp_micros(F.unix_date(utc_date(start)).cast("bigint") * MICROS_PER_DAY)
    return summed(periods.withColumn("grain", grain).withColumn(
        "period_start", F.when(F.col("grain") == "window", start).when(F.col("grain") == "hour", utc_hour(start)).otherwise(day)))
