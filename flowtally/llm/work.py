"""Intermediate results and gapless numbering shared by the text operators."""

from __future__ import annotations

import ctypes
import shutil
import tempfile
from collections.abc import Callable, Iterator, Sequence
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowtally.session import fresh_folder

PACKAGE = Path(__file__).resolve().parent.parent
_SHIPPED: set[str] = set()

# Rows that a Python function holds results for at once.
BATCH_ROWS = 1000

# Rows that one task numbers; more rows get more buckets, not larger ones.
ROWS_PER_BUCKET = 200_000


def saved(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written as Parquet to the shared work folder and reread.

    Cuts the lineage, survives lost executors and gives the planner a true
    size, so that joins with a small result are broadcast without a hint.
    """
    path = fresh_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def numbered(df: DataFrame, groups: Sequence[str], order: Sequence[str], n_rows: int, out: str) -> DataFrame:
    """Number the rows of every group from 0 without gaps, no group in one task.

    Rows fall into hash buckets of about ``ROWS_PER_BUCKET``; a bucket is
    numbered by ``order`` and shifted by the sizes of the buckets before it.
    ``df`` must give the same rows when it is read again (a saved table).
    """
    buckets = max(1, -(-n_rows // ROWS_PER_BUCKET))
    dealt = df.withColumn("_bucket", F.pmod(F.xxhash64(*order), F.lit(buckets)))
    before = Window.partitionBy(*groups).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    shifts = (
        dealt.groupBy(*groups, "_bucket").agg(F.count(F.lit(1)).alias("_size"))
        .withColumn("_shift", F.coalesce(F.sum("_size").over(before), F.lit(0))).drop("_size")
    )
    within = Window.partitionBy(*groups, "_bucket").orderBy(*order)
    place = F.row_number().over(within) - 1 + F.col("_shift")
    return dealt.join(shifts, [*groups, "_bucket"]).withColumn(out, place.cast("long")).drop("_bucket", "_shift")


def _return_memory() -> None:
    """Give freed memory back to the system: Spark keeps a Python worker for later tasks, whatever it held before."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def map_batches(df: DataFrame, function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: str) -> DataFrame:
    """``df.mapInArrow`` in batches of ``BATCH_ROWS`` at most, for functions that use this package's modules.

    The package is sent to the executors once a session.
    """
    context = df.sparkSession.sparkContext
    if context.applicationId not in _SHIPPED:
        archive = shutil.make_archive(f"{tempfile.mkdtemp()}/{PACKAGE.name}", "zip", PACKAGE.parent, PACKAGE.name)
        context.addPyFile(archive)
        _SHIPPED.add(context.applicationId)

    def in_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from function(batch.slice(at, BATCH_ROWS) for batch in batches for at in range(0, batch.num_rows, BATCH_ROWS))
        _return_memory()

    return df.mapInArrow(in_parts, schema)
