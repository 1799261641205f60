"""Join documents whose word shingles are nearly equal, exactly and without pairs of all.

Jaccard distance is a metric, but texts that share nothing all lie at distance
1 from one another, so pivots drawn at random could not tell them apart. The
pivots here come from signatures: the universe of shingles is cut into blocks,
finer for larger sets, so that two linked sets must agree in one block at least.
The smallest set with a signature is the pivot of a region, and every set that
shares one of its signatures is replicated into it. Size rings, joined with
their neighbours across the boundary, keep the number of blocks fitting. A
region is joined exactly by comparing with one pivot after another, skipping
what the triangle inequality rules out and what is linked already. Regions with
too many shingles are divided: each part meets the pivot first, which links most
near copies, and then only sets that are still apart meet one another.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowtally.llm.hashed_counts import bucket_counts
from flowtally.llm.words import FOLD, SPACES, mixed, text_slices, windows
from flowtally.llm.work import map_batches, saved
from flowtally.operators.components import component_roots
from flowtally.operators.joins import broadcast_if_bounded

# Shingles that one task compares at once, about 100 MB with its working arrays.
REGION_SHINGLES = 2_000_000
FREQUENCY_BITS = 16
# Blocks beyond the number needed, so that common and empty ones can be left out.
SPARE_BLOCKS = 0.3
RING_GROWTH = 1.5
# Sets that a task remembers, to sign exact copies once; copies of others are only signed again.
MAX_REMEMBERED = 1_000_000


def shingle_sets(column: pa.Array, words: int) -> Iterator[np.ndarray]:
    """For each text, the sorted hashes of its distinct shingles; of all its words if they are fewer."""
    for texts in text_slices(column, FOLD):
        starts, ends = texts.pieces(SPACES)
        bounds = texts.bounds(starts)
        hashes = texts.hashes(starts, ends)
        shingles, firsts = windows(hashes, bounds, words)
        for i in range(len(texts)):
            own = shingles[firsts[i]:firsts[i + 1]]
            if len(own):
                yield np.unique(own)
            elif n := bounds[i + 1] - bounds[i]:
                whole, _ = windows(hashes[bounds[i]:bounds[i + 1]], np.array([0, n]), int(n))
                yield mixed(whole + np.uint64(n))
            else:
                yield own


def set_hash(shingles: np.ndarray) -> int:
    """One signed 64-bit value for a whole set."""
    return int(mixed(np.array([shingles.sum() + np.uint64(len(shingles))], np.uint64)).astype(np.int64)[0])


def _bucket(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(64 - FREQUENCY_BITS)).astype(np.int64)


@lru_cache(maxsize=None)
def _rings(size: int, percent: int) -> tuple[tuple[int, int, int], ...]:
    """The rings that a set of this size belongs to: start, number of blocks, and how many shingles it may differ in.

    The smaller set of a pair decides the ring. Where nothing may differ, only equal sets link.
    """
    rings, low = [], 1
    while low <= size:
        high = max(low, int(low * RING_GROWTH) - 1)
        if size <= high:
            differing = size * (100 - percent) // percent
        else:
            differing = (size + high) * (100 - percent) // (100 + percent)
        if high >= -(-percent * size // 100) and differing:
            most = high * (100 - percent) // percent
            rings.append((low, int((most + 1) * (1 + SPARE_BLOCKS)) + 1, differing))
        low = high + 1
    return tuple(rings)


def signatures(shingles: np.ndarray, percent: int, frequency: np.ndarray) -> np.ndarray:
    """Signatures of which two sets share one at least if their similarity reaches ``percent``.

    A pair differing in d shingles agrees in all but d blocks. Both sets sort
    their blocks in one order, rarest first and empty ones last; then the first
    d + 1 or more of each must have one in common.
    """
    found = []
    common = frequency[_bucket(shingles)]
    spread = mixed(shingles)
    for ring, blocks, differing in _rings(len(shingles), percent):
        block = (spread % np.uint64(blocks)).astype(np.int64)
        # Exact sums of both halves: each stays far below 2**53.
        low = np.bincount(block, (spread & np.uint64(0xFFFFFFFF)).astype(np.float64), blocks).astype(np.uint64)
        high = np.bincount(block, (spread >> np.uint64(32)).astype(np.float64), blocks).astype(np.uint64)
        rarest = np.full(blocks, np.iinfo(np.int64).max)
        np.minimum.at(rarest, block, common)
        place = np.arange(blocks, dtype=np.uint64) + np.uint64(ring << 32)
        signature = mixed(mixed(low + (high << np.uint64(32))) + mixed(high) + mixed(place))
        found.append(signature[np.lexsort((signature, rarest))[:differing + 1]])
    return np.concatenate(found) if found else np.empty(0, np.uint64)


def region_links(values: np.ndarray, offsets: np.ndarray, percent: int, component: np.ndarray | None = None) -> list[tuple[int, int]]:
    """Links that connect all sets of a region which links of ``percent`` or more connect.

    Each set in turn is the pivot for the later ones outside its component.
    Distances to the first pivot rule out sets that lie further apart than a link.
    ``component`` numbers the sets by what is linked already.
    """
    sizes = np.diff(offsets)
    n = len(sizes)
    _, codes = np.unique(values, return_inverse=True)
    marked = np.zeros(int(codes.max()) + 1 if len(codes) else 1, bool)
    component = np.arange(n) if component is None else component.copy()
    reach = 1 - percent / 100 + 1e-9
    first_distance = None
    links = []
    for pivot in range(n - 1):
        others = pivot + 1 + np.flatnonzero(component[pivot + 1:] != component[pivot])
        if not len(others):
            # All that are left are linked.
            break
        small, large = np.minimum(sizes[others], sizes[pivot]), np.maximum(sizes[others], sizes[pivot])
        if first_distance is not None:
            near = np.abs(first_distance[others] - first_distance[pivot]) <= reach
            others = others[near & (100 * small >= percent * large)]
        if not len(others):
            continue
        own = codes[offsets[pivot]:offsets[pivot + 1]]
        marked[own] = True
        if first_distance is not None and 4 * len(others) < n:
            shared = np.array([np.count_nonzero(marked[codes[offsets[o]:offsets[o + 1]]]) for o in others])
        else:
            all_shared = np.add.reduceat(marked[codes], offsets[:-1], dtype=np.int64)
            shared = all_shared[others]
            if first_distance is None:
                first_distance = 1 - all_shared / (sizes + sizes[pivot] - all_shared)
        marked[own] = False
        linked = others[100 * shared >= percent * (sizes[others] + sizes[pivot] - shared)]
        if len(linked):
            joined, first = np.unique(component[linked], return_index=True)
            component[np.isin(component, joined)] = component[pivot]
            links.extend((pivot, int(other)) for other in linked[first])
    return links


def near_duplicates(documents: DataFrame, shingle_words: int = 3, percent: int = 90) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` for every row of ``documents`` (``doc_id``, ``text``).

    Documents link when the shared shingles are ``percent`` or more of all
    shingles of both; ``component_id`` is the smallest doc_id that links reach.
    A text of fewer words than a shingle is one shingle. Null texts and texts
    without words have no shingles, link with nothing and are their own
    component. Rows that repeat a doc_id are linked by their texts like others;
    a null doc_id is never the smallest unless its component has no other.
    Shingles and sets are compared by 64-bit hashes.
    """
    spark = documents.sparkSession
    texts = documents.select(F.col("doc_id").cast("long"), "text")

    def buckets(column: pa.Array) -> Iterator[np.ndarray]:
        for part in text_slices(column, FOLD):
            starts, ends = part.pieces(SPACES)
            yield _bucket(windows(part.hashes(starts, ends), part.bounds(starts), shingle_words)[0])

    # A number for each of 65,536 buckets, whatever the size of the corpus.
    frequency = spark.sparkContext.broadcast(bucket_counts(texts.select("text"), buckets, 1 << FREQUENCY_BITS))

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        signed: set[int] = set()
        for batch in batches:
            sets = list(shingle_sets(batch.column(1), shingle_words))
            hashes = [set_hash(s) if len(s) else None for s in sets]
            marks = []
            for own, shingles in zip(hashes, sets):
                # Exact copies within a task need no signatures of their own.
                new = own is not None and own not in signed
                marks.append(signatures(shingles, percent, frequency.value).astype(np.int64) if new else np.empty(0, np.int64))
                if new and len(signed) < MAX_REMEMBERED:
                    signed.add(own)
            ends = np.cumsum([0, *map(len, marks)]).astype(np.int32)
            yield pa.record_batch({
                "doc_id": batch.column(0),
                "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
                "set": pa.array(hashes, pa.int64()),
                "signatures": pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.empty(0, np.int64), *marks]))),
            })

    described_rows = saved(
        map_batches(texts, described, "doc_id bigint, n_shingles bigint, set bigint, signatures array<bigint>"), "jaccard-sets"
    )
    rows = described_rows.drop("signatures")
    signed = described_rows.select("set", F.explode("signatures").alias("signature"))
    # One shuffle of the signatures. A set has many, so even a large group of near copies spreads over many of them.
    holders = Window.partitionBy("signature")
    shared = signed.withColumns({"pivot": F.min("set").over(holders), "other": F.max("set").over(holders)}).where("pivot <> other")
    sizes = rows.where("set is not null").select("set", "n_shingles").distinct()
    members = saved(shared.select("pivot", "set").distinct().join(sizes, "set"), "jaccard-regions")
    links = _links(texts, rows, members, shingle_words, percent)
    roots = component_roots(links).withColumnRenamed("node", "set")
    smallest = rows.where("set is not null").groupBy("set").agg(F.min("doc_id").alias("least"), F.count(F.lit(1)).alias("copies"))
    grouped = smallest.join(roots, "set", "left").where("root is not null or copies > 1").withColumn("root", F.coalesce("root", "set"))
    least = grouped.groupBy("root").agg(F.min("least").alias("component_id"))
    components = saved(grouped.join(least, "root").select("set", "component_id"), "jaccard-components")
    return rows.join(components, "set", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def _links(texts: DataFrame, rows: DataFrame, members: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Links ``a``, ``b`` between set hashes that connect all sets which links of ``percent`` or more connect."""
    parts = F.least(F.ceil(F.sum("n_shingles") / REGION_SHINGLES), F.count(F.lit(1))).cast("int")
    large = saved(members.groupBy("pivot").agg(parts.alias("parts")).where("parts > 1"), "jaccard-large")
    part = F.pmod(F.xxhash64("set"), F.col("parts")).cast("int")
    # Every part holds the pivot, so its near copies are linked in time proportional to their number.
    cells = members.join(large, "pivot", "left").select("pivot", "set", F.col("set").alias("root"), F.explode(
        F.when(F.col("parts").isNull(), F.array(F.lit(0)))
        .when(F.col("set") == F.col("pivot"), F.sequence(F.lit(0), F.col("parts") - 1)).otherwise(F.array(part))
    ).alias("cell")).withColumn("cell", F.col("cell").cast("string"))
    links = saved(_compared(texts, rows, cells, shingle_words, percent), "jaccard-links")
    if large.isEmpty():
        return links
    apart = saved(_still_apart(members.join(large.select("pivot"), "pivot"), links), "jaccard-apart")
    if apart.isEmpty():
        return links
    return links.union(_compared(texts, rows, apart, shingle_words, percent))


def _still_apart(members: DataFrame, links: DataFrame) -> DataFrame:
    """Cells (``pivot``, ``cell``) in which all sets of large regions meet that ``links`` leave in different components.

    A component that fills half a region or more has pieces of its own, which need not meet one another; the other
    sets of a region share mixed pieces. Any two pieces make a cell.
    """
    half = REGION_SHINGLES / 2
    roots = component_roots(links).withColumnRenamed("node", "set")
    sets = saved(members.join(roots, "set", "left").withColumn("root", F.coalesce("root", "set")), "jaccard-rooted")
    weights = sets.groupBy("pivot", "root").agg(F.sum("n_shingles").alias("weight"))
    # A few rows for each half region of shingles.
    own = saved(weights.where(F.col("weight") > half).select("pivot", "root", F.col("root").cast("string").alias("lot")), "jaccard-lots")
    lots = sets.join(own, ["pivot", "root"], "left").withColumn("lot", F.coalesce("lot", F.lit("mixed")))
    slices = F.least(F.ceil(F.sum("n_shingles") / half), F.count(F.lit(1)))
    sizes = lots.groupBy("pivot", "lot").agg(slices.alias("slices"))
    slice_ = F.pmod(F.xxhash64("set"), F.col("slices"))
    dealt = saved(lots.join(sizes, ["pivot", "lot"]).withColumn("piece", F.concat_ws(":", "lot", slice_)), "jaccard-pieces")
    pieces = saved(dealt.select("pivot", "lot", "piece").distinct(), "jaccard-lots")
    other = pieces.select("pivot", F.col("lot").alias("other_lot"), F.col("piece").alias("other"))
    pairs = pieces.join(other, "pivot").where("piece <= other and (lot <> other_lot or lot = 'mixed')")
    ends = F.array_distinct(F.array("piece", "other"))
    cells = pairs.select("pivot", F.concat_ws(" ", "piece", "other").alias("cell"), F.explode(ends).alias("piece"))
    return dealt.join(cells, ["pivot", "piece"]).select("pivot", "set", "root", "cell")


def _compared(texts: DataFrame, rows: DataFrame, cells: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Links between the sets of each cell (``pivot``, ``cell``) that differ in ``root``, what they are linked to already."""
    wanted = saved(
        rows.join(cells.select("set").distinct(), "set", "left_semi").groupBy("set").agg(F.min("doc_id").alias("wanted")).select("wanted").distinct(),
        "jaccard-wanted",
    )
    chosen = texts.join(broadcast_if_bounded(wanted, wanted.count()), F.col("doc_id").eqNullSafe(F.col("wanted")), "left_semi")

    def named(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = pa.array([set_hash(s) if len(s) else None for s in shingle_sets(batch.column(0), shingle_words)], pa.int64())
            yield pa.record_batch({"set": hashes, "text": batch.column(0)})

    # Texts take less room in a shuffle than their shingles, which do not compress.
    sets = map_batches(chosen.select("text"), named, "set bigint, text string").dropDuplicates(["set"])

    def joined(region: pa.Table) -> pa.Table:
        region = region.select(["set", "root", "text"])
        _, component, members = np.unique(region.column("root").to_numpy(), return_inverse=True, return_counts=True)
        # Sets of small components come first: once they are compared, a large one needs nothing more.
        order = np.lexsort((region.column("set").to_numpy(), members[component]))
        region = region.take(pa.array(order))
        shingles = [s for chunk in region.column("text").chunks for s in shingle_sets(chunk, shingle_words)]
        offsets = np.cumsum([0, *map(len, shingles)])
        ids = region.column("set").to_numpy()
        found = np.array(region_links(np.concatenate(shingles), offsets, percent, component[order]), np.int64).reshape(-1, 2)
        return pa.table({"a": ids[found[:, 0]], "b": ids[found[:, 1]]})

    return cells.join(sets, "set").groupBy("pivot", "cell").applyInArrow(joined, "a bigint, b bigint").distinct()


def document_near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's number of three-word shingles and its component of near copies."""
    return near_duplicates(spark.read.parquet(f"{tables}/documents.parquet"))
