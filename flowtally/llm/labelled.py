"""Bounded, reproducible samples of labelled documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: Column, folds: int, fold: int) -> Column:
    """Whether the checksum of the id puts a document into the fold that no label is learnt from."""
    return F.coalesce(F.pmod(F.crc32(doc_id.cast("string")), F.lit(folds)) == fold, F.lit(False))


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, usable: Column, most: int) -> DataFrame:
    """``doc_id``, ``text`` and ``label`` of about ``most`` labelled documents at random, or of all if they are fewer.

    Labels that are null or not ``usable`` are left out. The ids of a sample are
    few enough to broadcast, so no text is shuffled.
    """
    known = labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull() & usable).select(
        "doc_id", F.col(label).cast("double").alias("label")
    ).dropDuplicates(["doc_id"])
    n = known.count()
    share = F.pmod(F.xxhash64(F.lit("sample"), "doc_id"), F.lit(1_000_000)) < int(1_000_000 * min(1.0, most / max(n, 1)))
    return documents.select("doc_id", "text").join(F.broadcast(known.where(share)), "doc_id")
