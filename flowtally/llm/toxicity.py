"""Score texts for toxicity with boosted trees over a few dense features.

A lexicon of insulting words and word beginnings is learnt from one part of the
labelled documents. The features say how densely a text uses it, how close to
words of address, and how it uses capitals, punctuation and disguised spelling.
Trees learn from a second part, and an isotonic fit on a third turns their
output into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowtally.llm.hashed_counts import bucket_counts
from flowtally.llm.labelled import held_out, labelled_sample
from flowtally.llm.words import FOLD, Texts, mixed, text_slices
from flowtally.llm.work import map_batches, saved

BUCKET_BITS = 20
MAX_EXAMPLES = 30_000
# Occurrences at the corpus's rate that are added to those seen, so that rare words prove nothing.
PRIOR_COUNT = 12
BEGINNINGS = (5, 6, 7)  # bytes
SURE, LIKELY = 0.8, 0.5
NEAR_WORDS = 6

# Usual replacements of letters in disguised spelling.
LETTERS = FOLD.copy()
for sign, letter in zip(b"013457@$", b"oieastas"):
    LETTERS[sign] = letter
# Words end at white space and at punctuation that does not stand for a letter.
BREAKS = bytes(b for b in range(0x80) if not chr(b).isalnum() and chr(b) not in "@$")
# Second-person words in English, German, French and Spanish.
ADDRESS = (
    "you your yours yourself du dich dir dein deine ihr euch euer tu toi te ton ta tes vous votre vos "
    "tú ti tuyo usted ustedes vosotros"
).split()

FEATURES = (
    "sure_density", "likely_density", "sure_words", "strongest", "address_density", "near_address",
    "capital_share", "shouted_words", "punctuation", "disguised",
)


def _words(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    starts, ends = texts.pieces(BREAKS)
    return starts, ends, texts.bounds(starts)


def _terms(texts: Texts, starts: np.ndarray, ends: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Buckets of whole words, then of their beginnings, with a mask of the words that are long enough."""
    shift = np.uint64(64 - BUCKET_BITS)
    yield (texts.hashes(starts, ends) >> shift).astype(np.int64), np.ones(len(starts), bool)
    for size in BEGINNINGS:
        long = ends - starts > size
        hashes = texts.hashes(starts[long], starts[long] + size)
        yield (mixed(hashes + np.uint64(size)) >> shift).astype(np.int64), long


def term_buckets(column: pa.Array) -> Iterator[np.ndarray]:
    for texts in text_slices(column, LETTERS):
        starts, ends, _ = _words(texts)
        for buckets, _ in _terms(texts, starts, ends):
            yield buckets


def learn_lexicon(toxic: DataFrame, other: DataFrame) -> np.ndarray:
    """For each hashed term, how surely its use marks a toxic text (0 to 1), from two tables of ``text``."""
    bad, good = (bucket_counts(texts.select("text"), term_buckets, 1 << BUCKET_BITS) for texts in (toxic, other))
    # Compare rates, so that the rarer label's terms are not at a disadvantage.
    rate = bad.sum() / max(good.sum(), 1)
    return ((bad + 0.1 * PRIOR_COUNT * min(rate, 1)) / (bad + rate * good + PRIOR_COUNT * min(rate, 1) + 1e-9)).astype(np.float32)


_ADDRESS_TEXTS = next(text_slices(pa.array([" ".join(ADDRESS)]), LETTERS))
ADDRESS_HASHES = np.sort(_ADDRESS_TEXTS.hashes(*_ADDRESS_TEXTS.pieces(BREAKS)))


def _sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    total = np.concatenate(([0], np.cumsum(values)))
    return total[bounds[1:]] - total[bounds[:-1]]


def text_features(texts: Texts, lexicon: np.ndarray) -> np.ndarray:
    """A row of ``FEATURES`` for each text; texts without words have zeros."""
    starts, ends, bounds = _words(texts)
    strength = np.zeros(len(starts), np.float32)
    for buckets, long in _terms(texts, starts, ends):
        strength[long] = np.maximum(strength[long], lexicon[buckets])
    n = np.maximum(np.diff(bounds), 1)
    size = np.maximum(np.diff(texts.offsets), 1)
    sure = strength >= SURE
    strongest = np.zeros(len(texts))
    filled = np.flatnonzero(np.diff(bounds))
    if len(filled):
        strongest[filled] = np.maximum.reduceat(strength, bounds[:-1][filled])

    address = np.isin(texts.hashes(starts, ends), ADDRESS_HASHES)
    passed = np.concatenate(([0], np.cumsum(address)))
    text_of = np.searchsorted(bounds, np.arange(len(starts)), "right") - 1
    at = np.arange(len(starts))
    nearby = passed[np.minimum(at + NEAR_WORDS + 1, bounds[text_of + 1])] > passed[np.maximum(at - NEAR_WORDS, bounds[text_of])]

    data = texts.data
    capital = (data >= 65) & (data <= 90)
    capitals = np.concatenate(([0], np.cumsum(capital)))
    letter = capital | ((data >= 97) & (data <= 122)) | (data >= 0xC0)
    letters = np.concatenate(([0], np.cumsum(letter)))
    sign = np.isin(data, list(b"013457@$"))
    signs = np.concatenate(([0], np.cumsum(sign)))
    shouted = (ends - starts > 2) & (capitals[ends] - capitals[starts] == ends - starts)
    disguised = (signs[ends] > signs[starts]) & (letters[ends] > letters[starts])
    return np.column_stack([
        _sums(sure, bounds) / n, _sums(strength >= LIKELY, bounds) / n, np.log1p(_sums(sure, bounds)), strongest,
        _sums(address, bounds) / n, _sums(sure & nearby, bounds) / n,
        _sums(capital, texts.offsets) / size, _sums(shouted, bounds) / n,
        _sums(np.isin(data, list(b"!?")), texts.offsets) / size, _sums(disguised, bounds) / n,
    ])


def with_features(documents: DataFrame, lexicon: np.ndarray, label: bool = False) -> DataFrame:
    """``doc_id`` and ``features`` (and ``label``) of every row of ``documents``."""
    sent = documents.sparkSession.sparkContext.broadcast(lexicon)

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [text_features(texts, sent.value) for texts in text_slices(batch.column(1), LETTERS)]
            values = np.concatenate([np.empty((0, len(FEATURES))), *rows])
            ends = pa.array(np.arange(len(values) + 1, dtype=np.int32) * len(FEATURES))
            yield pa.record_batch(
                {"doc_id": batch.column(0), "features": pa.ListArray.from_arrays(ends, pa.array(values.ravel()))}
                | ({"label": batch.column(2)} if label else {})
            )

    columns = [F.col("doc_id").cast("long"), "text", *["label"] * label]
    found = map_batches(documents.select(*columns), described, "doc_id bigint, features array<double>" + ", label double" * label)
    return found.withColumn("features", array_to_vector("features"))


@dataclass
class ToxicityModel:
    """A learnt lexicon, trees and calibration; without toxic and other examples every score is ``constant``."""

    lexicon: np.ndarray
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None
    constant: float = 0.0

    def score(self, documents: DataFrame) -> DataFrame:
        """``doc_id`` and ``score`` (0 to 1) of every row of ``documents`` (``doc_id``, ``text``), null and empty texts too."""
        if self.trees is None:
            return documents.select(F.col("doc_id").cast("long"), F.lit(self.constant).alias("score"))
        raw = _raw_scores(self.trees, with_features(documents, self.lexicon))
        return self.calibration.transform(raw).select("doc_id", F.least(F.greatest("score", F.lit(0.0)), F.lit(1.0)).alias("score"))


def _raw_scores(trees: GBTClassificationModel, rows: DataFrame) -> DataFrame:
    return trees.transform(rows).withColumn("raw", vector_to_array("probability")[1]).drop(
        "rawPrediction", "probability", "prediction", "features"
    )


def train(examples: DataFrame) -> ToxicityModel:
    """Learn from ``examples`` (``doc_id``, ``text``, ``label`` 0 or 1), each third for another part of the model."""
    third = F.pmod(F.xxhash64(F.lit("part"), "doc_id"), F.lit(5))
    for_words = examples.where(third < 2)
    lexicon = learn_lexicon(for_words.where("label = 1"), for_words.where("label = 0"))
    rest = saved(with_features(examples.where(third >= 2), lexicon, label=True).withColumn("part", F.pmod(F.xxhash64(F.lit("part"), "doc_id"), F.lit(5))), "toxicity-examples")
    for_trees, for_fit = rest.where("part < 4"), rest.where("part = 4")
    labels = {r[0] for r in for_trees.select("label").distinct().collect()}
    if len(labels) < 2 or for_fit.isEmpty():
        return ToxicityModel(lexicon, constant=max(labels, default=0.0))
    trees = GBTClassifier(maxIter=15, maxDepth=3, stepSize=0.3, seed=1).fit(for_trees.select("features", "label"))
    calibration = IsotonicRegression(featuresCol="raw", predictionCol="score").fit(_raw_scores(trees, for_fit))
    return ToxicityModel(lexicon, trees, calibration)


def document_toxicity(spark: SparkSession, tables: str, max_examples: int = MAX_EXAMPLES) -> DataFrame:
    """Every document's toxicity score; a third of the ids, by checksum, is never learnt from."""
    documents = spark.read.parquet(f"{tables}/documents.parquet")
    fold = held_out(F.col("doc_id"), 3, 1)
    examples = labelled_sample(documents, spark.read.parquet(f"{tables}/labels.parquet"), "toxic", ~fold, max_examples)
    return train(examples).score(documents).select(
        "doc_id", fold.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted")
    )
