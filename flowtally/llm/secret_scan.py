"""Find secrets in texts and tell live ones from widely copied examples.

Candidates come from patterns with exact positions. Who holds a candidate
decides what it is worth: the corpus is grouped by the candidate's hash, and
a value found with many owners or repositories is a copied example, while a
value that one owner alone holds looks live. Long mixed tokens are reported
without any keyword too, and judged alike.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowtally.llm.work import saved


@dataclass(frozen=True)
class Kind:
    """A pattern; ``value`` is the group that holds the secret, of ``least`` characters or more."""

    name: str
    pattern: str
    value: int = 0
    least: int = 1


BASE_KINDS = (
    Kind("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Kind("access", r"AKIA[A-Z0-9]{16,}"),
    # A shorter run never holds a longer one, so the length can stand in the pattern.
    Kind("hex", r"[0-9a-f]{24,}"),
)
# Tokens of 20 or more letters and digits with all three sorts of character.
BARE = Kind("bare", r"(?<![A-Za-z0-9])(?=[A-Za-z]*[0-9])(?=[A-Z0-9]*[a-z])(?=[a-z0-9]*[A-Z])[A-Za-z0-9]{20,}")


def _matches(text: Column, kind: Kind, order: int) -> Column:
    """Leftmost non-overlapping matches in text order, each with the number of characters since the one before."""
    pattern = F.lit(kind.pattern)
    pieces = F.arrays_zip(
        F.transform(F.split(text, kind.pattern, -1), F.length).alias("gap"),
        F.transform(F.regexp_extract_all(text, pattern, F.lit(0)), F.length).alias("size"),
        F.regexp_extract_all(text, pattern, F.lit(kind.value)).alias("value"),
    )
    # The last gap has no match after it.
    found = F.transform(
        F.filter(pieces, lambda p: p["size"].isNotNull()),
        lambda p: F.struct(F.lit(order).alias("order"), p["gap"].alias("gap"), p["size"].alias("size"),
                           F.when(F.length(p["value"]) >= kind.least, p["value"]).alias("value")),
    )
    nothing = F.array().cast("array<struct<order:int,gap:int,size:int,value:string>>")
    return F.when(text.rlike(kind.pattern), found).otherwise(nothing)


def _placed(matches: DataFrame) -> DataFrame:
    """Start and end of every match in code points, end exclusive; bare tokens that touch a base match are left out.

    The running sums go over the matches of one text, so the work grows with
    their number.
    """
    one_kind = Window.partitionBy("row", "order").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    placed = matches.repartition("row").withColumn("end", F.sum(F.col("gap") + F.col("size")).over(one_kind).cast("int"))
    placed = placed.withColumn("start", F.col("end") - F.col("size")).where(F.col("value").isNotNull())
    is_base = F.col("order") < len(BASE_KINDS)
    up_to, from_on = (
        Window.partitionBy("row").orderBy(by).rangeBetween(Window.unboundedPreceding, Window.currentRow)
        for by in (F.col("start").asc(), F.col("start").desc())
    )
    reached = F.coalesce(F.max(F.when(is_base, F.col("end"))).over(up_to) > F.col("start"), F.lit(False))
    reaches = F.coalesce(F.min(F.when(is_base, F.col("start"))).over(from_on) < F.col("end"), F.lit(False))
    return placed.withColumn("apart", ~(reached | reaches)).where(is_base | F.col("apart"))


def _joined(spans: Column) -> Column:
    names = F.array(*(F.lit(k.name) for k in (*BASE_KINDS, BARE)))
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", F.element_at(names, s["order"] + 1), s["start"], s["end"])), ","
    )


def scan_secrets(texts: DataFrame, max_owners: int = 1) -> DataFrame:
    """The secret spans of every row of ``texts``, each judged by who else holds its value.

    ``texts`` has ``key``, ``text``, ``repository`` and ``owner``. The result
    has ``key`` and ``spans`` for every row, sorted by start: all that the base
    patterns find, and bare tokens apart from those. ``live`` is true for values
    that no more than ``max_owners`` owners and repositories hold and false for
    copied examples. Null texts are read as empty; null owners and
    repositories count as one owner and one repository.
    """
    text = F.coalesce("text", F.lit(""))
    found = saved(
        texts.select(
            "key", F.coalesce("repository", F.lit("")).alias("repository"), F.coalesce("owner", F.lit("")).alias("owner"),
            F.concat(*(_matches(text, kind, i) for i, kind in enumerate((*BASE_KINDS, BARE)))).alias("matches"),
            F.monotonically_increasing_id().alias("row"),
        ),
        "secret-matches",
    )
    matches = found.select("row", "repository", "owner", F.posexplode("matches").alias("place", "match"))
    candidates = saved(
        _placed(matches.select("row", "repository", "owner", "place", "match.*")).select(
            "row", "repository", "owner", "start", "order", "end", F.sha2("value", 256).alias("hash")
        ),
        "secret-spans",
    )
    held = candidates.groupBy("hash").agg(
        ((F.count_distinct("owner") <= max_owners) & (F.count_distinct("repository") <= max_owners)).alias("live")
    )
    judged = F.struct("start", "order", "end", "live")
    # The spans of one row are no more than its text holds.
    known = candidates.join(held, "hash").groupBy("row").agg(
        F.array_sort(F.collect_list(judged)).alias("spans")
    )
    nothing = F.array().cast("array<struct<start:int,order:int,end:int,live:boolean>>")
    return found.select("key", "row").join(known, "row", "left").select("key", F.coalesce("spans", nothing).alias("spans"))


def redacted(text: Column, spans: Column) -> Column:
    """``text`` with every span replaced by ``[SECRET]`` if it is live and ``[EXAMPLE]`` if it is a copied example."""
    def step(done: Column, span: Column) -> Column:
        between = F.substring(text, done["at"] + 1, span["start"] - done["at"])
        mark = F.when(span["live"], "[SECRET]").otherwise("[EXAMPLE]")
        return F.struct(
            F.greatest(done["at"], span["end"]).alias("at"),
            F.when(span["start"] >= done["at"], F.concat(done["out"], between, mark)).otherwise(done["out"]).alias("out"),
        )

    return F.aggregate(
        spans, F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), step,
        lambda done: F.concat(done["out"], F.substring(text, done["at"] + 1, F.length(text))),
    )


def _count_of(order: int) -> Column:
    """How many of the spans are of the kind with this place in ``BASE_KINDS``."""
    return F.size(F.filter("spans", lambda s: s["order"] == order)).cast("long")


def document_secrets(spark: SparkSession, tables: str) -> DataFrame:
    """Secret spans of every document; its source stands for both repository and owner."""
    documents = spark.read.parquet(f"{tables}/documents.parquet")
    scanned = scan_secrets(documents.select(
        F.col("doc_id").alias("key"), "text", F.col("source").alias("repository"), F.col("source").alias("owner")
    ))
    base = F.filter("spans", lambda s: s["order"] < len(BASE_KINDS))
    counts = [_count_of(i).alias(f"n_{kind.name}") for i, kind in enumerate(BASE_KINDS)]
    return scanned.select(
        F.col("key").alias("doc_id"), *counts, F.sha2(_joined(base), 256).alias("base_sha256"), _joined(F.col("spans")).alias("spans"),
        F.size(F.filter("spans", lambda s: s["live"])).cast("long").alias("n_live"),
    )
