"""Logistic regression over hashed word n-grams, trained with follow-the-regularised-leader updates.

Training runs in parallel: every task learns weights from its own share of the
examples, and the weights are averaged. A document's score is a sparse dot
product of its n-gram counts with the averaged weights.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowtally.llm.labelled import held_out, labelled_sample
from flowtally.llm.words import SPACES, Texts, per_text, text_slices, windows
from flowtally.llm.work import map_batches

BUCKET_BITS = 18
SIZE = (1 << BUCKET_BITS) + 1  # the last weight is the intercept
MAX_EXAMPLES = 60_000
EXAMPLES_PER_TASK = 10_000
PASSES = 4
ALPHA, BETA, L1, L2 = 0.5, 1.0, 0.05, 0.1


def _features(texts: Texts) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each text, its buckets and their values: counts over the root of all n-grams, and the intercept."""
    starts, ends = texts.pieces(SPACES)
    hashes, bounds = texts.hashes(starts, ends), texts.bounds(starts)
    grams = [windows(hashes, bounds, words) for words in (1, 2)]
    for i in range(len(texts)):
        own = np.concatenate([found[firsts[i]:firsts[i + 1]] for found, firsts in grams])
        buckets, counts = np.unique(own >> np.uint64(64 - BUCKET_BITS), return_counts=True)
        yield np.append(buckets.astype(np.int64), SIZE - 1), np.append(counts / np.sqrt(max(len(own), 1)), 1.0)


def _sigmoid(x: float) -> float:
    return float(1 / (1 + np.exp(-np.clip(x, -35, 35))))


def follow_the_leader(examples: list[tuple[np.ndarray, np.ndarray, float]], passes: int = PASSES) -> np.ndarray:
    """Weights after ``passes`` over the examples, one update for each."""
    z, n = np.zeros(SIZE), np.zeros(SIZE)

    def weights(at: np.ndarray | slice) -> np.ndarray:
        shrunk = np.sign(z[at]) * np.maximum(np.abs(z[at]) - L1, 0)
        return -shrunk / ((BETA + np.sqrt(n[at])) / ALPHA + L2)

    for turn in range(passes):
        for i in np.random.default_rng(turn).permutation(len(examples)):
            buckets, values, label = examples[i]
            w = weights(buckets)
            gradient = (_sigmoid(w @ values) - label) * values
            squared = gradient * gradient
            z[buckets] += gradient - (np.sqrt(n[buckets] + squared) - np.sqrt(n[buckets])) / ALPHA * w
            n[buckets] += squared
    return weights(slice(None))


def train(examples: DataFrame) -> np.ndarray:
    """Averaged weights learnt from ``examples`` (``text``, ``label`` 0 or 1); without examples all are 0."""
    tasks = max(1, -(-examples.count() // EXAMPLES_PER_TASK))

    def learnt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = []
        for batch in batches:
            labels = iter(batch.column(1).to_pylist())
            for texts in text_slices(batch.column(0)):
                own += [(*features, next(labels)) for features in _features(texts)]
        if own:
            weights = follow_the_leader(own) * len(own)
            used = np.flatnonzero(weights)
            yield pa.record_batch({
                "bucket": pa.array(np.append(used, -1), pa.int32()), "weight": pa.array(np.append(weights[used], float(len(own)))),
            })

    parts = map_batches(examples.select("text", "label").repartition(tasks), learnt, "bucket int, weight double")
    summed = parts.groupBy("bucket").agg(F.sum("weight").alias("weight")).toArrow()
    weights = np.zeros(SIZE + 1)
    weights[summed.column("bucket").to_numpy()] = summed.column("weight").to_numpy()
    return weights[:-1] / max(weights[-1], 1.0)


def score(documents: DataFrame, weights: np.ndarray) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of every row; null and empty texts get the intercept's score."""
    sent = documents.sparkSession.sparkContext.broadcast(weights)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.empty(0)]
            for texts in text_slices(batch.column(1)):
                starts, ends = texts.pieces(SPACES)
                hashes, bounds = texts.hashes(starts, ends), texts.bounds(starts)
                total, n = np.zeros(len(texts)), np.zeros(len(texts))
                for words in (1, 2):
                    grams, firsts = windows(hashes, bounds, words)
                    total += per_text(sent.value[(grams >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)], firsts)
                    n += np.diff(firsts)
                margin = total / np.sqrt(np.maximum(n, 1)) + sent.value[-1]
                found.append(1 / (1 + np.exp(-np.clip(margin, -35, 35))))
            yield pa.record_batch({"doc_id": batch.column(0), "score": pa.array(np.concatenate(found))})

    return map_batches(documents.select(F.col("doc_id").cast("long"), "text"), scored, "doc_id bigint, score double")


def document_quality_scores(spark: SparkSession, tables: str, max_examples: int = MAX_EXAMPLES) -> DataFrame:
    """Every document's quality score; a quarter of the ids, by checksum, is never learnt from."""
    documents = spark.read.parquet(f"{tables}/documents.parquet")
    fold = held_out(F.col("doc_id"), 4, 2)
    examples = labelled_sample(documents, spark.read.parquet(f"{tables}/labels.parquet"), "quality", ~fold, max_examples)
    return score(documents, train(examples)).select(
        "doc_id", fold.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted")
    )
