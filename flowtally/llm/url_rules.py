"""Judge URLs by a list of host and path rules, through a blocked Bloom filter.

A rule is a canonical URL without its scheme, such as ``example.org/en/1``: it
fits its host, all subdomains and every path that starts with the rule's. The
candidates of a URL are its host and parent domains, each with the path cut at
every length that occurs in the list. A blocked Bloom filter drops nearly all
candidates that are not listed; an exact hash join removes what it let through
by mistake, and the longest rule that is left decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowtally.llm.work import saved

ENTRIES_PER_BLOCK = 16
LANES = ("w0", "w1", "w2", "w3")
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

PAGE_RULES = [
    ("org/", "allow"),
    ("example.org/es/", "block"),
    ("example.org/en/1", "block"),
    ("com/fr/", "allow"),
    ("com/de/", "block"),
]


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to the path, query or fragment; A-Z lower-cased."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to the query or fragment."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _block(key: str, n_blocks: int) -> Column:
    return F.pmod(F.xxhash64(F.lit("block"), F.col(key)), F.lit(n_blocks))


def _bits(key: str) -> list[Column]:
    """One bit for each 64-bit lane of the key's block."""
    return [
        F.expr(f"shiftleft(1L, cast(shiftrightunsigned(xxhash64('lane', {key}), {6 * i}) & 63 as int))")
        for i in range(len(LANES))
    ]


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url", otherwise: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every row of ``pages``.

    ``rules`` has ``rule`` and ``verdict``. Null rules fit nothing; of a rule
    listed with both verdicts, ``block`` holds. The longest fitting rule wins,
    of equally long ones the greater text. A URL that no rule fits, or that is
    null or has no ``://``, gets ``otherwise`` and a null rule. Repeated rows
    stay. Columns of ``pages`` with the four names above are replaced.
    """
    listed = saved(
        rules.where(F.col("rule").isNotNull()).select(
            F.concat(F.translate(F.regexp_extract("rule", "^[^/]*", 0), UPPER, LOWER),
                     F.regexp_extract("rule", "(?s)^[^/]*(.*)$", 1)).alias("rule"),
            "verdict",
        ).groupBy("rule").agg(F.max("verdict").alias("verdict")),
        "url-rules",
    )
    # At most one length for each position of the longest rule.
    sizes = [r[0] for r in listed.select(F.length(F.regexp_extract("rule", "(?s)^[^/]*(.*)$", 1))).distinct().collect()]
    # No rule fits a domain of more labels than the longest listed host has.
    most_labels = listed.agg(F.max(F.size(F.split(F.regexp_extract("rule", "^[^/]*", 0), r"\.")))).first()[0] or 1
    n_blocks = max(1, -(-listed.count() // ENTRIES_PER_BLOCK))
    blocks = saved(
        listed.select(_block("rule", n_blocks).alias("block"), *(b.alias(w) for b, w in zip(_bits("rule"), LANES)))
        .groupBy("block").agg(*(F.bit_or(w).alias(w) for w in LANES)),
        "url-filter",
    )

    judged = pages.withColumns({"host": url_host(F.col(url)), "path": url_path(F.col(url))}).drop("rule", "verdict")
    labels = F.split("host", r"\.")
    domains = F.transform(
        F.sequence(F.greatest(F.lit(1), F.size(labels) - most_labels + 1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), ".")
    )
    cuts = F.filter(F.array(*map(F.lit, sizes)).cast("array<int>"), lambda n: n <= F.length("path"))
    candidates = (
        judged.select("host", "path").distinct()
        .select("host", "path", F.explode(domains).alias("domain"))
        .select("host", "path", "domain", F.explode(cuts).alias("cut"))
        .select("host", "path", F.concat("domain", F.expr("substring(path, 1, cut)")).alias("rule"))
    )
    passed = F.lit(True)
    for bit, lane in zip(_bits("rule"), LANES):
        passed = passed & (F.col(lane).bitwiseAND(bit) != 0)
    possible = candidates.withColumn("block", _block("rule", n_blocks)).join(blocks, "block").where(passed)
    best = (
        possible.select("host", "path", "rule").join(listed, "rule")
        .groupBy("host", "path").agg(F.max(F.struct(F.length("rule").alias("size"), "rule", "verdict")).alias("best"))
    )
    return judged.join(best, ["host", "path"], "left").withColumns(
        {"rule": F.col("best.rule"), "verdict": F.coalesce("best.verdict", F.lit(otherwise))}
    ).drop("best")


def page_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Every page's host, path, deciding rule and verdict under ``PAGE_RULES``."""
    rules = spark.createDataFrame(PAGE_RULES, "rule string, verdict string")
    pages = spark.read.parquet(f"{tables}/pages.parquet").select("page_id", "url")
    return judge_urls(pages, rules).select("page_id", "host", "path", "rule", "verdict")
