"""Broadcast only what is proven small.

A broadcast hint skips the shuffle of the large side, but it bypasses the
planner's own size check, so these helpers hint only when a row bound is
known: per-delivery tables have at most one row per delivered file, lookup
tables at most one row per lookup line. Beyond the limit the plain join is
left to the planner (sort-merge or shuffle-hash, with AQE switching to a
broadcast at run time if the side turns out small).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows that are cheap to ship to every executor (per-file or lookup rows of
# at most a few hundred bytes each: tens of megabytes).
MAX_BROADCAST_ROWS = 500_000


def broadcast_if_bounded(small: DataFrame, row_bound: int, limit: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``small`` with a broadcast hint when ``row_bound`` (proven) is within ``limit``."""
    return F.broadcast(small) if row_bound <= limit else small
