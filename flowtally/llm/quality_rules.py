"""Keep documents that pass fixed rules and read more like trusted text than like the corpus.

Trusted documents and the whole corpus each give a multinomial over hashed word
n-grams. A document's score is the mean log-likelihood ratio of its n-grams
under the two, so its length does not count. Every document gets a score, and a
fixed threshold decides.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowtally.llm.hashed_counts import bucket_counts
from flowtally.llm.words import SPACES, Texts, per_text, text_slices, windows
from flowtally.llm.work import map_batches

BUCKET_BITS = 16
LEAST_SCORE = -0.3
SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
REPORT_DDL = (
    "doc_id bigint, n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, score double"
)


def _ngrams(texts: Texts) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Buckets of all words and word pairs, with the index of each text's first."""
    starts, ends = texts.pieces(SPACES)
    hashes, bounds = texts.hashes(starts, ends), texts.bounds(starts)
    for words in (1, 2):
        grams, firsts = windows(hashes, bounds, words)
        yield (grams >> np.uint64(64 - BUCKET_BITS)).astype(np.int64), firsts


def ngram_buckets(column: pa.Array) -> Iterator[np.ndarray]:
    for texts in text_slices(column):
        for buckets, _ in _ngrams(texts):
            yield buckets


def log_ratios(trusted: np.ndarray, raw: np.ndarray) -> np.ndarray:
    """For each bucket, the log of its share in trusted text over its share in the corpus, add-one smoothed."""
    share = lambda counts: (counts + 1) / (counts.sum() + len(counts))
    return np.log(share(trusted)) - np.log(share(raw))


def _repeats(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """For each text, the lines equal to an earlier one and the words in repeated three-word windows."""
    starts, ends = texts.pieces(SPACES)
    bounds = texts.bounds(starts)
    grams, firsts = windows(texts.hashes(starts, ends), bounds, 3)
    opens, closes = texts.pieces(b"\n")
    with_word = np.searchsorted(starts, closes) > np.searchsorted(starts, opens)
    opens, closes = opens[with_word], closes[with_word]
    lines, line_bounds = texts.hashes(opens, closes), texts.bounds(opens)
    n_lines, n_words = np.zeros(len(texts), np.int64), np.zeros(len(texts), np.int64)
    for i in range(len(texts)):
        own = lines[line_bounds[i]:line_bounds[i + 1]]
        n_lines[i] = len(own) - len(np.unique(own))
        _, which, times = np.unique(grams[firsts[i]:firsts[i + 1]], return_inverse=True, return_counts=True)
        twice = times[which] > 1
        if twice.any():
            covered = np.zeros(len(twice) + 2, bool)
            for k in range(3):
                covered[k:len(twice) + k] |= twice
            n_words[i] = covered.sum()
    return n_lines, n_words


def score_quality(documents: DataFrame, ratios: np.ndarray) -> DataFrame:
    """Counts for the fixed rules and the n-gram score of every row of ``documents`` (``doc_id``, ``text``).

    Null texts and texts without words have zero counts and the score 0.
    """
    weights = documents.sparkSession.sparkContext.broadcast(ratios)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = []
            for texts in text_slices(batch.column(1)):
                starts, _ = texts.pieces(SPACES)
                spaces = np.isin(texts.data, list(SPACES))
                letters = (texts.data & 0xC0) != 0x80
                total, n = np.zeros(len(texts)), np.zeros(len(texts))
                for buckets, firsts in _ngrams(texts):
                    total += per_text(weights.value[buckets], firsts)
                    n += np.diff(firsts)
                columns.append((
                    np.diff(texts.bounds(starts)), per_text(letters & ~spaces, texts.offsets),
                    per_text(SYMBOLS[texts.data], texts.offsets), *_repeats(texts), total / np.maximum(n, 1),
                ))
            names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "score")
            if columns:
                found = dict(zip(names, map(np.concatenate, zip(*columns))))
                yield pa.record_batch({"doc_id": batch.column(0)} | {k: pa.array(v) for k, v in found.items()})

    return map_batches(documents.select(F.col("doc_id").cast("long"), "text"), scored, REPORT_DDL)


def trusted_texts(documents: DataFrame, good: DataFrame) -> DataFrame:
    """The ``text`` of every row of the table ``documents`` whose ``doc_id`` is in ``good``.

    Only ids are joined. That gives one bit for each row of a file, 4 KB for 32,768 rows,
    by which the texts are chosen where they are read; they are never shuffled.
    ``documents`` must come straight from files.
    """
    row = F.col("_metadata.row_index")
    placed = (F.col("_metadata.file_path").alias("_file"), F.bitmap_bucket_number(row).alias("_block"), F.bitmap_bit_position(row).alias("_bit"))
    marks = documents.select("doc_id", *placed).join(good, "doc_id", "left_semi").groupBy("_file", "_block").agg(
        F.bitmap_construct_agg("_bit").alias("_marks")
    )
    byte = F.conv(F.hex(F.substring("_marks", (F.col("_bit") / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("long")
    marked = F.getbit(byte, (F.col("_bit") % 8).cast("int")) == 1
    return documents.select("text", *placed).join(F.broadcast(marks), ["_file", "_block"]).where(marked).select("text")


def document_quality(spark: SparkSession, tables: str, least_score: float = LEAST_SCORE) -> DataFrame:
    """Every document's rule counts and whether it is kept.

    All documents labelled as good are the trusted text; all documents are the
    corpus. Without any trusted text no text can be likened to it and the fixed rules
    alone decide.
    """
    documents = spark.read.parquet(f"{tables}/documents.parquet")
    good = spark.read.parquet(f"{tables}/labels.parquet").where("quality = 1").select("doc_id")
    trusted = bucket_counts(trusted_texts(documents, good), ngram_buckets, 1 << BUCKET_BITS)
    ratios = log_ratios(trusted, bucket_counts(documents.select("text"), ngram_buckets, 1 << BUCKET_BITS))
    likened = F.lit(not trusted.any()) | (F.col("score") >= least_score)
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return score_quality(documents, ratios).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed"),
        (~failed & likened).alias("kept"), "score",
    )
