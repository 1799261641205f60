"""Count hashed features over a whole corpus in a fixed number of buckets."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowtally.llm.work import map_batches


def bucket_counts(texts: DataFrame, buckets: Callable[[pa.Array], Iterator[np.ndarray]], size: int) -> np.ndarray:
    """How often each of ``size`` buckets occurs in the first column of ``texts``.

    ``buckets`` turns a column into arrays of bucket numbers. Every task adds up
    what it reads and passes on one row for each bucket it met; the driver gets
    ``size`` numbers, however large the corpus.
    """
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            for found in buckets(batch.column(0)):
                total += np.bincount(found, minlength=size)
        met = np.flatnonzero(total)
        yield pa.record_batch({"bucket": pa.array(met, pa.int32()), "n": pa.array(total[met])})

    summed = map_batches(texts, counted, "bucket int, n bigint").groupBy("bucket").agg(F.sum("n").alias("n"))
    found = summed.toArrow()
    counts = np.zeros(size, np.int64)
    counts[found.column("bucket").to_numpy()] = found.column("n").to_numpy()
    return counts
