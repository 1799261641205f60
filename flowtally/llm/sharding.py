"""Spread documents over shards of equal row counts, linked ones together.

Balanced label propagation: groups of linked documents are laid in one line that
is cut into shards, so that no more groups are split than there are cuts. Then
documents move in rounds towards the shard where most of the documents that
share a link key with them are, until none can. A shard admits only as many newcomers as its quota has room for, so the
sizes stay even after every round. Documents without links have no say and fill
the places left over. Each key votes with one row of counts, so no group of
linked documents is ever expanded into pairs or gathered into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowtally.llm.work import ROWS_PER_BUCKET, numbered, saved

COPIES_PER_SALT = 50_000


def _quotas(n_rows: int, shards: int) -> list[int]:
    return [n_rows // shards + (s < n_rows % shards) for s in range(shards)]


def _shard_at(place: Column, sizes: list[int]) -> Column:
    """The shard that holds a place in a line cut into pieces of ``sizes``."""
    ends = F.array(*(F.lit(sum(sizes[: s + 1])).cast("long") for s in range(len(sizes))))
    return F.size(F.filter(ends, lambda end: end <= place))


def _starts(groups: DataFrame, n_groups: int) -> DataFrame:
    """Where each of ``groups`` (``link``, ``count``) starts when all are laid in one line, bucket by bucket."""
    buckets = max(1, -(-n_groups // ROWS_PER_BUCKET))
    dealt = groups.withColumn("bucket", F.pmod(F.xxhash64("link"), F.lit(buckets)))
    total = lambda column, window: F.coalesce(F.sum(column).over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    shifts = dealt.groupBy("bucket").agg(F.sum("count").alias("size")).select(
        "bucket", total("size", Window.orderBy("bucket")).alias("shift")
    )
    within = total("count", Window.partitionBy("bucket").orderBy("link"))
    return dealt.join(shifts, "bucket").select("link", (F.col("shift") + within).alias("start"))


def _loads(placed: DataFrame, shards: int) -> list[int]:
    found = dict(placed.groupBy("shard").count().collect())  # one row a shard
    return [found.get(s, 0) for s in range(shards)]


def _wishes(placed: DataFrame, room: list[int]) -> DataFrame:
    """Documents that would rather be elsewhere: ``wish`` is their key's fullest shard with room."""
    counts = placed.groupBy("link", "shard").agg(F.count(F.lit(1)).alias("n"))
    open_shards = F.array(*(F.lit(r > 0) for r in room))
    # Ties go to the shard with the greater hash for this key, alike for all its documents.
    rank = F.struct("n", F.xxhash64("link", "shard").alias("tie"), "shard")
    keys = counts.groupBy("link").agg(
        F.max(F.when(F.element_at(open_shards, F.col("shard") + 1), rank)).alias("best"),
        F.map_from_entries(F.collect_list(F.struct("shard", F.struct("n", F.xxhash64("link", "shard").alias("tie"))))).alias("now"),
        F.ceil(F.sum("n") / COPIES_PER_SALT).cast("int").alias("salts"),
    ).where(F.size("now") > 1)
    # A key's row is repeated for every COPIES_PER_SALT documents, so that a hot key is spread.
    split = keys.withColumn("salt", F.explode(F.sequence(F.lit(0), F.col("salts") - 1))).drop("salts")
    salts = keys.select("link", "salts").where(F.col("salts") > 1)
    dealt = placed.join(salts, "link", "left").withColumn(
        "salt", F.pmod(F.xxhash64("row"), F.coalesce("salts", F.lit(1))).cast("int")
    )
    here = F.col("now")[F.col("shard")]
    better = F.struct(F.col("best.n"), F.col("best.tie")) > here
    return dealt.join(split, ["link", "salt"]).where(better).select("row", F.col("best.shard").alias("wish"))


def balanced_shards(documents: DataFrame, shards: int) -> DataFrame:
    """Give every row of ``documents`` a ``shard`` and a ``slot`` in it.

    ``documents`` has a unique ``row`` and a ``link`` key: rows with equal keys
    are linked, null keys link nothing. It must be a saved table. Shard sizes
    differ by one row at most. Groups larger than a shard are split, and up to
    ``shards`` - 1 others if there are too few unlinked rows to make room for
    them. Slots count from 0 without gaps.
    """
    n_rows = documents.count()
    quotas = _quotas(n_rows, shards)
    groups = saved(documents.where(F.col("link").isNotNull()).groupBy("link").count().where("count > 1"), "shard-groups")
    starts = saved(_starts(groups, groups.count()), "shard-starts")
    linked = saved(documents.join(starts, "link").select("row", "link", "start"), "shard-links")
    n_linked = linked.count()
    placed = saved(
        numbered(linked, ["link"], ["row"], n_linked, "at").select(
            "row", "link", _shard_at(F.col("start") + F.col("at"), _quotas(n_linked, shards)).alias("shard")
        ),
        "shard-round",
    )
    loads = _loads(placed, shards)
    # Every move takes a row to a shard with at least as many of its group, so the rounds come to an end.
    while n_linked:
        room = [q - n for q, n in zip(quotas, loads)]
        wishes = saved(_wishes(placed, room), "shard-wishes")
        n_wishes = wishes.count()
        if not n_wishes:
            break
        admitted = numbered(wishes, ["wish"], ["row"], n_wishes, "at").where(
            F.col("at") < F.element_at(F.array(*map(F.lit, room)), F.col("wish") + 1)
        )
        placed = saved(
            placed.join(admitted.select("row", "wish"), "row", "left")
            .select("row", "link", F.coalesce("wish", "shard").alias("shard")),
            "shard-round",
        )
        loads = _loads(placed, shards)

    free = [q - n for q, n in zip(quotas, loads)]
    ends = [sum(free[: s + 1]) for s in range(shards)]
    single = documents.join(placed.select("row"), "row", "left_anti").select("row")
    filled = numbered(saved(single, "shard-singles"), [], ["row"], n_rows - n_linked, "at").withColumn("shard", _shard_at(F.col("at"), free)).select(
        "row", "shard",
        (F.col("at") + F.element_at(F.array(*(F.lit(n - e + f).cast("long") for n, e, f in zip(loads, ends, free))), F.col("shard") + 1)).alias("slot"),
    )
    return numbered(placed, ["shard"], ["row"], n_linked, "slot").select("row", "shard", "slot").unionByName(filled)


def document_shards(spark: SparkSession, tables: str, shards: int = 40) -> DataFrame:
    """All documents in shards of equal row counts; documents with equal texts are linked.

    ``size`` is the text's UTF-8 bytes plus 16. A null text has no bytes, the
    checksum 0 and no links. Rows that repeat a doc_id are placed one by one.
    """
    text = F.coalesce("text", F.lit(""))
    documents = saved(
        spark.read.parquet(f"{tables}/documents.parquet").select(
            "doc_id",
            (F.octet_length(text) + 16).cast("long").alias("size"),
            F.crc32(text).alias("text_crc32"),
            F.unhex(F.sha2("text", 256)).alias("link"),
            F.monotonically_increasing_id().alias("row"),
        ),
        "shard-documents",
    )
    return documents.join(balanced_shards(documents.select("row", "link"), shards), "row").select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
