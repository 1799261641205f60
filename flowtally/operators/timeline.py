"""Reports over imported windows: volume series, coverage, overlaps, lateness.

Inputs here are per-window tables (the ledger, one row per imported window)
and the window rollups. Windows are few next to flow rows (one per quarter
hour of tap output), so ordered windows over the whole ledger are affordable;
anything per flow row is aggregated first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowtally.functions.ipv4 import ipv4_to_long
from flowtally.functions.timecols import (
    MICROS_PER_DAY,
    epoch_minute,
    from_epoch_minute,
    utc_date,
    utc_hour,
    utc_week_monday,
    whole_seconds_between,
    window_token,
)
from flowtally.operators.prefix import label_by_prefix
from flowtally.operators.ranking import global_rank, top_k
from flowtally.operators.rollup import LENGTH_BITS
from flowtally.schema import FLOW_KEY, VOLUMES

SLOT_MINUTES = 15
SLOTS_PER_DAY = 96


def window_volume_series(ledger: DataFrame, rollup: DataFrame) -> DataFrame:
    per_window = rollup.groupBy("file_token").agg(
        *[F.sum(v).alias(v) for v in VOLUMES],
        F.sum("rows").alias("kept_rows"),
        F.count(F.lit(1)).alias("flows"),
    )
    joined = ledger.select("file_token", "start_ts", "end_ts").join(per_window, "file_token", "left")
    zero = F.lit(0).cast("bigint")
    return joined.select(
        "file_token",
        "start_ts",
        "end_ts",
        *[F.coalesce(F.col(c), zero).alias(c) for c in [*VOLUMES, "kept_rows", "flows"]],
    )


def hourly_application_volume(rollup: DataFrame) -> DataFrame:
    return rollup.groupBy(utc_hour(F.col("start_ts")).alias("hour"), "application").agg(
        F.sum("total_volume").alias("total_volume"), F.count(F.lit(1)).alias("flows")
    )


def daily_host_volume(rollup: DataFrame, hosts: DataFrame) -> DataFrame:
    rows = rollup.select(
        utc_date(F.col("start_ts")).alias("day"), "src", ipv4_to_long(F.col("src")).alias("src_int"), "total_volume"
    )
    labelled = label_by_prefix(rows, "src_int", "hostname", hosts)
    return labelled.groupBy("day", "hostname").agg(
        F.sum("total_volume").alias("total_volume"), F.countDistinct("src").alias("sources")
    )


def weekly_top_applications(rollup: DataFrame, k: int = 5) -> DataFrame:
    per_week = rollup.groupBy(utc_week_monday(F.col("start_ts")).alias("week"), "application").agg(
        F.sum("total_volume").alias("total_volume")
    )
    order = Window.partitionBy("week").orderBy(F.col("total_volume").desc(), F.col("application").asc())
    ranked = per_week.withColumn("rank", F.row_number().over(order).cast("int"))
    return ranked.where(F.col("rank") <= k).select("week", "rank", "application", "total_volume")


def busiest_windows(series: DataFrame, k: int = 10) -> DataFrame:
    order = [F.col("total_volume").desc(), F.col("file_token").asc()]
    return top_k(series, order, k).select(
        F.col("rank").cast("int"), "file_token", "start_ts", "total_volume", "flows"
    )


def port_scan_suspects(rollup: DataFrame, n: int = 100) -> DataFrame:
    grouped = rollup.groupBy("file_token", "src").agg(
        F.countDistinct("dst", "dport").alias("services"),
        F.countDistinct("dst").alias("destinations"),
        F.sum("total_volume").alias("total_volume"),
    )
    return grouped.where(F.col("services") >= n)


def approx_distinct_flows_per_day(rollup: DataFrame, rsd: float = 0.01) -> DataFrame:
    key_hash = F.xxhash64(*FLOW_KEY)
    return rollup.groupBy(utc_date(F.col("start_ts")).alias("day")).agg(
        F.approx_count_distinct(key_hash, rsd).alias("flows"),
        F.sum("total_volume").alias("total_volume"),
    )


def approx_volume_quantiles_per_application(rollup: DataFrame, accuracy: int = 10000) -> DataFrame:
    quantiles = F.percentile_approx("total_volume", [0.5, 0.9, 0.99], accuracy)
    grouped = rollup.groupBy("application").agg(F.count(F.lit(1)).alias("n"), quantiles.alias("q"))
    return grouped.select(
        "application",
        "n",
        *[F.get(F.col("q"), i).cast("bigint").alias(name) for i, name in enumerate(["p50", "p90", "p99"])],
    )


def flow_first_last_seen(rollup: DataFrame, flows: DataFrame) -> DataFrame:
    """First window (earliest start, then earlier end) and window count per key."""
    start = epoch_minute(F.col("start_ts"))
    packed_first = start * (1 << LENGTH_BITS) + (epoch_minute(F.col("end_ts")) - start)
    firsts = rollup.groupBy(*FLOW_KEY).agg(
        F.min(packed_first).alias("_first"), F.count(F.lit(1)).alias("windows")
    )
    first_start = F.shiftright(F.col("_first"), LENGTH_BITS)
    first_end = first_start + F.col("_first").bitwiseAND(F.lit((1 << LENGTH_BITS) - 1))
    return firsts.join(flows.select(*FLOW_KEY, "last_seen", "last_seen_ts"), FLOW_KEY).select(
        *FLOW_KEY,
        window_token(first_start, first_end).alias("first_seen"),
        from_epoch_minute(first_start).alias("first_seen_ts"),
        "last_seen",
        "last_seen_ts",
        "windows",
    )


def new_flows_per_window(ledger: DataFrame, rollup: DataFrame, first_last: DataFrame) -> DataFrame:
    new = first_last.groupBy(F.col("first_seen").alias("file_token")).agg(F.count(F.lit(1)).alias("new_flows"))
    per_window = rollup.groupBy("file_token").agg(F.count(F.lit(1)).alias("flows"))
    zero = F.lit(0).cast("bigint")
    return (
        ledger.select("file_token", "start_ts")
        .join(new, "file_token", "left")
        .join(per_window, "file_token", "left")
        .select(
            "file_token",
            "start_ts",
            F.coalesce("new_flows", zero).alias("new_flows"),
            F.coalesce("flows", zero).alias("flows"),
        )
    )


def window_coverage_gaps(ledger: DataFrame) -> DataFrame:
    """Per UTC day in the ledger's span, quarter-hour slots no window covers."""
    start_min = epoch_minute(F.col("start_ts"))
    end_min = epoch_minute(F.col("end_ts"))
    first_slot = F.ceil(start_min / SLOT_MINUTES) * SLOT_MINUTES
    last_slot = F.floor(end_min / SLOT_MINUTES) * SLOT_MINUTES - SLOT_MINUTES
    covered_slots = ledger.where(last_slot >= first_slot).select(
        F.explode(F.sequence(first_slot.cast("bigint"), last_slot.cast("bigint"), F.lit(SLOT_MINUTES).cast("bigint"))).alias("slot")
    ).distinct()
    days_micros = F.lit(MICROS_PER_DAY)
    span = ledger.agg(
        F.min(F.floor(F.unix_micros("start_ts") / days_micros)).alias("first_day"),
        F.max(F.floor(F.unix_micros("start_ts") / days_micros)).alias("last_day"),
    )
    days = span.select(F.explode(F.sequence("first_day", "last_day")).alias("day_n"))
    slots = days.select(
        "day_n",
        F.explode(
            F.sequence(
                F.col("day_n") * 1440, F.col("day_n") * 1440 + 1440 - SLOT_MINUTES, F.lit(SLOT_MINUTES).cast("bigint")
            )
        ).alias("slot"),
    )
    marked = slots.join(covered_slots.withColumn("covered", F.lit(1)), "slot", "left")
    per_day = marked.groupBy("day_n").agg(
        F.count("covered").cast("int").alias("covered"),
        F.min(F.when(F.col("covered").isNull(), F.col("slot"))).alias("_first_missing"),
    )
    return per_day.select(
        F.date_from_unix_date(F.col("day_n").cast("int")).alias("day"),
        "covered",
        (F.lit(SLOTS_PER_DAY) - F.col("covered")).cast("int").alias("missing"),
        F.when(F.col("_first_missing").isNotNull(), from_epoch_minute(F.col("_first_missing"))).alias("first_missing"),
    )


def overlapping_windows(ledger: DataFrame) -> DataFrame:
    """Pairs of imported windows whose spans overlap.

    Each window is listed under every quarter-hour slot it touches (at most
    97), pairs are formed only within a slot, and the exact overlap test
    then keeps the real ones: a bucketed range join, never a cross join.
    """
    start_min = epoch_minute(F.col("start_ts"))
    end_min = epoch_minute(F.col("end_ts"))
    touched = ledger.select(
        "file_token",
        start_min.alias("s"),
        end_min.alias("e"),
        F.explode(
            F.sequence(
                F.floor(start_min / SLOT_MINUTES).cast("bigint"),
                F.floor((end_min - 1) / SLOT_MINUTES).cast("bigint"),
            )
        ).alias("slot"),
    )
    a = touched.select(*[F.col(c).alias(f"a_{c}") for c in touched.columns])
    b = touched.select(*[F.col(c).alias(f"b_{c}") for c in touched.columns])
    pairs = a.join(
        b,
        (F.col("a_slot") == F.col("b_slot"))
        & (F.col("a_file_token") < F.col("b_file_token"))
        & (F.col("a_s") < F.col("b_e"))
        & (F.col("b_s") < F.col("a_e")),
    )
    overlap = F.least("a_e", "b_e") - F.greatest("a_s", "b_s")
    return pairs.select(
        F.col("a_file_token").alias("token_a"),
        F.col("b_file_token").alias("token_b"),
        overlap.cast("int").alias("overlap_minutes"),
    ).distinct()


def late_deliveries(ledger: DataFrame, tap_files: DataFrame, threshold_s: int = 3600) -> DataFrame:
    arrivals = tap_files.select("file_id", "arrived_at")
    joined = ledger.select("file_id", "file_token", "end_ts").join(arrivals, "file_id")
    # Days are ordered one by one; what came before a day is one row for each.
    joined = joined.withColumn("_day", utc_date(F.col("arrived_at")))
    days = joined.groupBy("_day").agg(F.max("end_ts").alias("_end")).select(
        F.col("_day").alias("_of_day"),
        F.max("_end").over(Window.orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)).alias("_days_end"),
    )
    earlier = Window.partitionBy("_day").orderBy("arrived_at", "file_id").rowsBetween(Window.unboundedPreceding, -1)
    with_prior = joined.withColumn("_day_end", F.max("end_ts").over(earlier)).join(
        days, F.col("_day").eqNullSafe(F.col("_of_day"))
    ).withColumn("_prior_end", F.greatest("_day_end", "_days_end"))
    lateness = whole_seconds_between(F.col("arrived_at"), F.col("end_ts"))
    out_of_order = F.coalesce(F.col("_prior_end") > F.col("end_ts"), F.lit(False))
    result = with_prior.select(
        "file_id", "file_token", "end_ts", "arrived_at", lateness.alias("lateness_s"), out_of_order.alias("out_of_order")
    )
    return result.where((F.col("lateness_s") > threshold_s) | F.col("out_of_order"))


def window_volume_anomalies(series: DataFrame, baseline: int = 96, threshold: float = 3.0, stretch: int = 10_000) -> DataFrame:
    """Windows whose volume lies ``threshold`` deviations above the ``baseline`` windows before them.

    The windows are numbered and divided into stretches; each stretch also gets the
    ``baseline`` windows before it, so all are scored side by side.
    """
    numbered = global_rank(series.select("file_token", "start_ts", "total_volume"), [F.col("start_ts"), F.col("file_token")], "_n")
    own = F.floor((F.col("_n") - 1) / stretch)
    last = F.floor((F.col("_n") - 1 + baseline) / stretch)
    dealt = numbered.select("*", own.alias("_own"), F.explode(F.sequence(own, last)).alias("_stretch"))
    before = Window.partitionBy("_stretch").orderBy("_n").rowsBetween(-baseline, -1)
    volume = F.col("total_volume").cast("double")
    scored = dealt.withColumns({"baseline_mean": F.avg(volume).over(before), "baseline_std": F.stddev_pop(volume).over(before)})
    z = F.when(F.col("baseline_std") != 0, (volume - F.col("baseline_mean")) / F.col("baseline_std"))
    return scored.where((F.col("_own") == F.col("_stretch")) & (F.col("_n") > baseline)).withColumn("z", z).where(F.col("z") > threshold).select(
        "file_token", "start_ts", "total_volume", "baseline_mean", "baseline_std", "z"
    )
