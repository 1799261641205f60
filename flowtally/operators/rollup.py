"""Sum flows per window and into running totals, with last-seen window and fingerprint.

The last-seen window is an arg-max (latest end, ties to the earlier start).
Instead of ``max_by`` on a string, which forces a sort-based aggregate, the
window is packed into one long, ``end_minute * 2048 + length_minutes``, whose
plain ``max`` runs in a hash aggregate; the token is formatted back from it
once per key. A window is 1 to 1440 minutes long, so the length fits in 11 bits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowtally.functions.ipv4 import ipv4_to_long
from flowtally.functions.timecols import MINUTES_PER_DAY, epoch_minute, from_epoch_minute, window_token
from flowtally.schema import FLOW_KEY, STATE_COLUMNS, VOLUMES

LENGTH_BITS = 11
OVERFLOW_MESSAGE = "a flow volume total passes 2^63-1; nothing is committed"


def pack_window(start_ts: Column, end_ts: Column) -> Column:
    end_minute = epoch_minute(end_ts)
    return end_minute * (1 << LENGTH_BITS) + (end_minute - epoch_minute(start_ts))


def pack_last_seen(last_seen: Column, last_seen_ts: Column) -> Column:
    """Packed window of a stored state row, rebuilt from its end time and the clock times in its token."""
    start, end = (
        F.substring(last_seen, at, 2).try_cast("int") * 60 + F.substring(last_seen, at + 3, 2).try_cast("int") for at in (12, 18)
    )
    # Equal times mean a whole day.
    minutes = F.pmod(end - start - 1, F.lit(MINUTES_PER_DAY)) + 1
    return epoch_minute(last_seen_ts) * (1 << LENGTH_BITS) + minutes


def no_overflow(total: Column) -> Column:
    """Pass a ``try_sum`` result through, failing the job if it overflowed."""
    return F.when(total.isNull(), F.raise_error(F.lit(OVERFLOW_MESSAGE))).otherwise(total)


def fingerprint(src: Column, dst: Column, dport: Column) -> Column:
    """Lower-case hex MD5 of ``src|dst|dport``; it leaves out the application."""
    return F.md5(F.concat_ws("|", src, dst, dport.cast("string")))


def finish_state(packed_totals: DataFrame, *more: Column) -> DataFrame:
    """Turn per-key sums and a packed last-seen window into state rows, with ``more`` columns behind."""
    packed = F.col("packed_window")
    end_minute = F.shiftright(packed, LENGTH_BITS)
    start_minute = end_minute - packed.bitwiseAND(F.lit((1 << LENGTH_BITS) - 1))
    return packed_totals.select(
        *FLOW_KEY,
        *[no_overflow(F.col(v)).alias(v) for v in VOLUMES],
        window_token(start_minute, end_minute).alias("last_seen"),
        from_epoch_minute(end_minute).alias("last_seen_ts"),
        ipv4_to_long(F.col("src")).alias("src_int"),
        ipv4_to_long(F.col("dst")).alias("dst_int"),
        fingerprint(F.col("src"), F.col("dst"), F.col("dport")).alias("unique_key"),
        *more,
    )


def _sum_by_key(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*FLOW_KEY).agg(
        *[F.try_sum(v).alias(v) for v in VOLUMES],
        F.max("packed_window").alias("packed_window"),
    )


def _packed_rollup(rollup: DataFrame) -> DataFrame:
    return rollup.select(*FLOW_KEY, *VOLUMES, pack_window(F.col("start_ts"), F.col("end_ts")).alias("packed_window"))


def _packed_state(state: DataFrame) -> DataFrame:
    return state.select(*FLOW_KEY, *VOLUMES, pack_last_seen(F.col("last_seen"), F.col("last_seen_ts")).alias("packed_window"))


def flow_totals(rollup: DataFrame) -> DataFrame:
    """Running totals per flow key from window rollup rows (one import from empty)."""
    return finish_state(_sum_by_key(_packed_rollup(rollup)))


def combined_totals(stored: DataFrame) -> DataFrame:
    """State rows with one row per flow key, from stored parts that may repeat keys."""
    return finish_state(_sum_by_key(_packed_state(stored)))


def check_overflow(state: DataFrame, added: DataFrame) -> None:
    """Fail if a total of ``state`` would pass the 64-bit range with ``added``; reads only the keys added."""
    touched = state.join(added.select(*FLOW_KEY), FLOW_KEY, "left_semi").select(*FLOW_KEY, *VOLUMES)
    totals = touched.unionByName(added.select(*FLOW_KEY, *VOLUMES)).groupBy(*FLOW_KEY).agg(
        *[F.try_sum(v).alias(v) for v in VOLUMES]
    )
    if not totals.where(" or ".join(f"{v} is null" for v in VOLUMES)).isEmpty():
        raise OverflowError(OVERFLOW_MESSAGE)


def merge_state(state: DataFrame, rollup: DataFrame) -> DataFrame:
    """Additive upsert of window rollups into an existing flow state.

    Known keys add volumes; new keys are inserted; ``last_seen`` moves only to
    a strictly later window end, ties keeping the earlier start. Expressed as a
    union and one aggregation, since Parquet tables have no ``MERGE``.
    """
    return finish_state(_sum_by_key(_packed_state(state).unionByName(_packed_rollup(rollup)))).select(*STATE_COLUMNS)


def compared_totals(stored: DataFrame, rollup: DataFrame) -> DataFrame:
    """State rows after ``rollup`` is added to ``stored`` parts that may repeat keys.

    ``known`` says whether the flow was stored before, and ``moved`` whether it is new or
    its totals or last window changed. One hash aggregation over numbers gives both sides.
    """
    rows = _packed_state(stored).withColumn("_old", F.lit(True)).unionByName(
        _packed_rollup(rollup).withColumn("_old", F.lit(False))
    )
    numbers = [*VOLUMES, "packed_window"]
    earlier = [(F.max if n == "packed_window" else F.try_sum)(F.when(F.col("_old"), F.col(n))).alias(f"_old_{n}") for n in numbers]
    both = rows.groupBy(*FLOW_KEY).agg(
        *[F.try_sum(v).alias(v) for v in VOLUMES], F.max("packed_window").alias("packed_window"), *earlier,
    )
    same = F.lit(True)
    for n in numbers:
        same = same & F.col(n).eqNullSafe(F.col(f"_old_{n}"))
    return finish_state(both, F.col("_old_packed_window").isNotNull().alias("known"), (~same).alias("moved"))
