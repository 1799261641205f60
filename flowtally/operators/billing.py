"""Burst rates of tap points, as carriers bill them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowtally.functions.timecols import utc_date

QUARTER_HOUR_SECONDS = 900


def burst_billing(windows: DataFrame, counts: DataFrame) -> DataFrame:
    """Per month and tap point, the volume that only a twentieth of the quarter-hours exceed.

    A quarter-hour without counts has the volume 0; one without a row in
    ``windows`` is left out. A month of one tap has a few thousand of them.
    """
    volumes = counts.groupBy("window_id").agg(F.sum("total_volume").alias("volume"))
    measured = windows.join(volumes, "window_id", "left").select(
        F.trunc(utc_date(F.col("start_ts")), "month").alias("month"), "tap", F.coalesce("volume", F.lit(0)).alias("volume")
    )
    of_month = Window.partitionBy("month", "tap")
    ranked = measured.withColumns({"n": F.count(F.lit(1)).over(of_month), "place": F.row_number().over(of_month.orderBy("volume"))})
    billed = F.col("place") == F.col("n") - F.floor(F.col("n") / 20)
    return ranked.groupBy("month", "tap").agg(
        F.count(F.lit(1)).alias("windows"), F.sum("volume").alias("total_volume"), F.max(F.when(billed, F.col("volume"))).alias("burst_volume")
    ).withColumn("burst_bps", F.col("burst_volume") * 8 / QUARTER_HOUR_SECONDS)
