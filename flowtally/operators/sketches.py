"""Heavy hitters in one bounded-memory pass: a weighted Misra-Gries summary.

Each task folds its rows, batch by batch, into at most ``counters`` (key,
weight) counters: add the batch's sums, and when more than ``counters`` keys
remain, subtract the next-largest weight from all and drop what falls to
zero or below. The per-task summaries (at most ``counters`` rows each) are
merged the same way. Every estimate is below the key's true weight by at most
total / (counters + 1), so with 2,000 counters a heavy hitter's estimate is
within 0.05% of the total. The total is added up in the same pass.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowtally.session import ensure_checkpoint_dir


def _shrink(summary: pd.Series, counters: int) -> pd.Series:
    if len(summary) <= counters:
        return summary
    cut = summary.nlargest(counters + 1).iloc[-1]
    reduced = summary - cut
    return reduced[reduced > 0]


def heavy_hitters(df: DataFrame, key_col: str, weight_col: str, counters: int = 2000) -> DataFrame:
    """``key_col, est_volume`` for keys that survive the summary (positive weights only)."""
    return hitters_and_total(df, key_col, weight_col, counters)[0]


def hitters_and_total(df: DataFrame, key_col: str, weight_col: str, counters: int) -> tuple[DataFrame, int]:
    """The :func:`heavy_hitters` of ``df`` and its total weight.

    ``df`` is read once; the summaries are stored before they are merged.
    """

    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        summary, total = pd.Series(dtype="int64"), 0
        for batch in batches:
            sums = batch.groupby(key_col, sort=False)[weight_col].sum()
            total += int(sums.sum())
            summary = _shrink(pd.concat([summary, sums]).groupby(level=0, sort=False).sum(), counters)
        yield pd.DataFrame({key_col: [*summary.index, None], "est_volume": [*summary.values, total]})

    schema = f"{key_col} string, est_volume bigint"
    rows = df.select(key_col, weight_col).where(F.col(weight_col) > 0)
    ensure_checkpoint_dir(df.sparkSession)
    partial = rows.where(F.col(key_col).isNotNull()).mapInPandas(summarize, schema).checkpoint()
    total = partial.where(F.col(key_col).isNull()).agg(F.sum("est_volume")).first()[0] or 0
    merged = partial.where(F.col(key_col).isNotNull()).groupBy(key_col).agg(F.sum("est_volume").alias("est_volume"))
    # Merged summaries hold at most counters x tasks rows; shrink once more.
    ranked = merged.orderBy(F.col("est_volume").desc(), F.col(key_col)).limit(counters + 1).collect()
    if len(ranked) <= counters:
        return merged, total
    cut = ranked[-1]["est_volume"]
    return merged.select(key_col, (F.col("est_volume") - F.lit(cut)).alias("est_volume")).where(
        F.col("est_volume") > 0
    ), total


def top_talkers(kept_rows: DataFrame, share: float = 0.0095, counters: int = 2000) -> DataFrame:
    """Sources sending at least ``share`` of all positive volume, with estimates.

    With the default counters the estimate error is at most 0.05% of the
    total, so every source with 1% or more is reported and none under 0.9%.
    """
    hitters, total = hitters_and_total(kept_rows, "src", "total_value", counters)
    if total == 0:
        return kept_rows.sparkSession.createDataFrame([], "src string, est_volume bigint, share double")
    return hitters.where(F.col("est_volume") >= F.lit(share * total)).select(
        "src", "est_volume", (F.col("est_volume") / F.lit(total)).alias("share")
    )
