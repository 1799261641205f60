"""From raw documents to token ids: drop toxic, repeated and contaminated texts, mask secrets, encode.

Every stage takes the documents that the one before it left and returns them
with the columns they came with; the last returns token ids. Documents are told
apart by ``doc_id``: rows that share one stay or go together, and rows without
one always stay. Null and empty texts are clean.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowtally.llm import jaccard, pieces, toxicity
from flowtally.llm.decontamination import find_passages, is_contaminated
from flowtally.llm.labelled import labelled_sample
from flowtally.llm.secret_scan import redacted, scan_secrets
from flowtally.llm.work import saved

TOXIC_SCORE = 0.7


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """``docs`` without the ids in ``rejected``; saved first, so that a short list is broadcast."""
    return docs.join(saved(rejected.select("doc_id").distinct(), "pipeline-rejected"), "doc_id", "left_anti").select(docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that a model learnt from the labelled ones scores as toxic."""
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    model = toxicity.train(labelled_sample(docs, labels, "toxic", F.lit(True), toxicity.MAX_EXAMPLES))
    return _without(docs, model.score(docs).where(F.col("score") >= TOXIC_SCORE))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep the smallest doc_id of every group linked by four fifths of their five-word shingles."""
    groups = jaccard.near_duplicates(docs, shingle_words=5, percent=80)
    return _without(docs, groups.where(F.col("doc_id") != F.col("component_id")))


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents of which a twentieth or more is benchmark passages."""
    found = find_passages(docs, spark.read.parquet(f"{tables}/benchmark.parquet"))
    return _without(docs, found.where(is_contaminated()))


def mask_secrets(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Replace secrets in the texts by marks that tell live ones from copied examples; ``n_chars`` follows."""
    key = F.struct("doc_id", F.xxhash64("text").alias("text_hash"))
    scanned = scan_secrets(docs.select(
        key.alias("key"), "text", F.col("source").alias("repository"), F.col("source").alias("owner")
    ))
    found = saved(
        scanned.where(F.size("spans") > 0).select("key.*", F.col("spans").alias("_spans"))
        .dropDuplicates(["doc_id", "text_hash"]).withColumnRenamed("doc_id", "_doc"),
        "pipeline-secrets",
    )
    same = F.col("doc_id").eqNullSafe(F.col("_doc")) & (F.xxhash64("text") == F.col("text_hash"))
    text = F.when(F.col("_spans").isNull(), F.col("text")).otherwise(redacted(F.col("text"), F.col("_spans")))
    masked = docs.join(found, same, "left").withColumn("text", text)
    return masked.withColumn(
        "n_chars", F.when(F.col("_spans").isNull(), F.col("n_chars")).otherwise(F.length("text"))
    ).select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The token ids of every document that is left."""
    return pieces.encode_texts(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("secrets", mask_secrets),
    ("tokens", encode),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages over the table of documents, each written before the next one reads it."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, tables), f"pipeline-{name.replace(' ', '-')}")
    return docs
