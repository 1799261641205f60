"""Time-zone-free timestamp helpers.

Windows are named in UTC. Spark's ``to_date``, ``date_trunc`` and
``date_format`` on timestamps follow the session time zone, so these helpers
work on epoch microseconds instead: the result is the same whatever zone the
session or the machine is set to.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_MINUTE = 60_000_000
MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000
MINUTES_PER_DAY = 1440


def utc_date(ts: Column) -> Column:
    """UTC calendar date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int")
    )


def utc_hour(ts: Column) -> Column:
    """Timestamp truncated to its UTC hour."""
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(MICROS_PER_HOUR)))


def utc_week_monday(ts: Column) -> Column:
    """Monday (UTC date) starting the ISO week of a timestamp."""
    day = F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int")
    # 1970-01-01 was a Thursday, so day 4 (1970-01-05) is a Monday.
    return F.date_from_unix_date(day - F.pmod(day - 4, F.lit(7)))


def epoch_minute(ts: Column) -> Column:
    """Whole minutes since the epoch."""
    return F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_MINUTE)).cast("bigint")


def from_epoch_minute(minute: Column) -> Column:
    return F.timestamp_micros(minute * F.lit(MICROS_PER_MINUTE))


def hh_mm(minute_of_day: Column) -> Column:
    """``HH-mm`` text of a minute of the day."""
    hours = F.lpad(F.floor(minute_of_day / 60).cast("string"), 2, "0")
    minutes = F.lpad(F.pmod(minute_of_day, F.lit(60)).cast("string"), 2, "0")
    return F.concat(hours, F.lit("-"), minutes)


def window_token(start_minute: Column, end_minute: Column) -> Column:
    """Window token ``yyyy-MM-dd_HH-mm_HH-mm`` from epoch minutes (UTC)."""
    day = F.floor(start_minute / MINUTES_PER_DAY).cast("int")
    date_text = F.date_format(F.date_from_unix_date(day), "yyyy-MM-dd")
    return F.concat(
        date_text,
        F.lit("_"),
        hh_mm(F.pmod(start_minute, F.lit(MINUTES_PER_DAY))),
        F.lit("_"),
        hh_mm(F.pmod(end_minute, F.lit(MINUTES_PER_DAY))),
    )


def whole_seconds_between(later: Column, earlier: Column) -> Column:
    """Whole seconds from ``earlier`` to ``later``, rounded down."""
    return F.floor((F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000)).cast("bigint")


def whole_minutes_between(later: Column, earlier: Column) -> Column:
    return F.floor(
        (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(MICROS_PER_MINUTE)
    ).cast("bigint")
