"""Compress vectors to a few bytes: one codebook entry for each part of a vector.

The vectors are dealt into blocks, and each part of a block gets a metric tree,
built once from the middle out: about a root of n anchors take the points
nearest to them, balls of anchors are merged upwards and divided downwards, and
every ball caches the sum and the number of its points. A round of k-means then
walks down the trees with the list of entries that may still be nearest.
Entries that a ball rules out are gone for all balls inside it, and once a
single entry is left, the whole ball is added by its cached sum, unopened.

Components are whole numbers and all comparisons between points and entries are
exact, so the result does not depend on blocks, partitions or their order.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowtally.llm.work import map_batches, saved
from flowtally.session import fresh_folder

# Vectors of one block, and points that a ball may hold undivided.
BLOCK_ROWS = 4000
LEAF_POINTS = 24
# Blocks are read back a few at a time.
ROW_GROUP_BYTES = 16 << 20
# Squared distances between parts of smaller whole numbers are exact in a double.
MOST = 1 << 22

TREE_FIELDS = {"row": "int", "point": "int", "first": "int", "last": "int", "right": "int", "radius": "double", "total": "bigint"}
ARROW_TYPES = {"int": pa.int32(), "double": pa.float64(), "bigint": pa.int64()}
TREE_TYPE = pa.struct([(name, pa.list_(ARROW_TYPES[kind])) for name, kind in TREE_FIELDS.items()])


@dataclass
class Ball:
    """Some points (by row), their sum, and the largest distance from their mean."""

    rows: np.ndarray
    total: np.ndarray
    radius: float
    inside: tuple[Ball, ...] = ()

    @property
    def middle(self) -> np.ndarray:
        return self.total / len(self.rows)


def _ball(points: np.ndarray, rows: np.ndarray, inside: tuple[Ball, ...] = ()) -> Ball:
    total = inside[0].total + inside[1].total if inside else points[rows].sum(axis=0)
    away = points[rows] - total / len(rows)
    return Ball(rows, total, float(np.sqrt(np.einsum("ij,ij->i", away, away).max())), inside)


def _anchored(points: np.ndarray, rows: np.ndarray) -> list[np.ndarray]:
    """Divide ``rows`` among about a root of their number of anchors, each the point furthest from those before it."""
    here = points[rows]
    owner = np.zeros(len(rows), np.int64)
    anchors = here[:1]
    away = np.linalg.norm(here - anchors[0], axis=1)
    while len(anchors) < np.sqrt(len(rows)) and away.max() > 0:
        new = here[away.argmax()]
        # A point nearer to its anchor than half way to the new one cannot change over.
        asked = np.flatnonzero(away > np.linalg.norm(anchors - new, axis=1)[owner] / 2)
        distance = np.linalg.norm(here[asked] - new, axis=1)
        won = distance < away[asked]
        owner[asked[won]], away[asked[won]] = len(anchors), distance[won]
        anchors = np.vstack([anchors, new])
    by_owner = np.argsort(owner, kind="stable")
    groups = np.split(by_owner, np.cumsum(np.bincount(owner, minlength=len(anchors)))[:-1])
    return [rows[group] for group in groups if len(group)]


def grow(points: np.ndarray, rows: np.ndarray) -> Ball:
    """The metric tree over ``points[rows]``: anchors first, then merged upwards to one ball and divided downwards."""
    if len(rows) <= LEAF_POINTS:
        return _ball(points, rows)
    groups = _anchored(points, rows)
    if len(groups) == 1:
        return _ball(points, rows)
    balls: list[Ball | None] = [grow(points, group) for group in groups]
    middles, radii = np.array([b.middle for b in balls]), np.array([b.radius for b in balls])
    cost = (np.linalg.norm(middles[:, None] - middles[None], axis=2) + radii[:, None] + radii[None]) / 2
    np.fill_diagonal(cost, np.inf)
    for _ in range(len(balls) - 1):
        # The two balls that fit into the smallest one.
        a, b = np.unravel_index(cost.argmin(), cost.shape)
        merged = _ball(points, np.concatenate([balls[a].rows, balls[b].rows]), (balls[a], balls[b]))
        balls[a], balls[b] = merged, None
        middles[a], radii[a] = merged.middle, merged.radius
        cost[b] = cost[:, b] = np.inf
        open_ = np.flatnonzero([ball is not None for ball in balls])
        cost[a, open_] = cost[open_, a] = (np.linalg.norm(middles[open_] - middles[a], axis=1) + radii[open_] + radii[a]) / 2
        cost[a, a] = np.inf
        root = merged
    return root


def flattened(root: Ball, points: np.ndarray) -> dict[str, np.ndarray]:
    """A tree as arrays. The first ball inside another follows it; ``right`` has the second, or 0 for an undivided ball."""
    first, last, right, radius, total, rows = [], [], [], [], [], []
    waiting = [(root, 0, -1)]
    while waiting:
        ball, begin, parent = waiting.pop()
        if parent >= 0:
            right[parent] = len(first)
        if ball.inside:
            left, other = ball.inside
            waiting += [(other, begin + len(left.rows), len(first)), (left, begin, -1)]
        else:
            rows.append(ball.rows)
        first.append(begin)
        last.append(begin + len(ball.rows))
        right.append(0)
        radius.append(ball.radius)
        total.append(ball.total)
    order = np.concatenate(rows)
    return {"row": order, "point": points[order].ravel(), "first": first, "last": last, "right": right, "radius": radius,
            "total": np.concatenate(total)}


@dataclass
class Owned:
    """The entry of every point in tree order, and each entry's sum and number of points."""

    entry: np.ndarray
    total: np.ndarray
    count: np.ndarray


def nearest(tree: dict[str, np.ndarray], entries: np.ndarray) -> Owned:
    """Find every point's nearest entry (the first of equally near ones) by walking down the tree."""
    width = entries.shape[1]
    points = tree["point"].reshape(-1, width).astype(np.float64)
    totals = tree["total"].reshape(-1, width)
    first, last, right, radius = (tree[name].tolist() for name in ("first", "last", "right", "radius"))
    middles = totals / (tree["last"] - tree["first"])[:, None]
    squares = np.einsum("ij,ij->i", entries, entries)
    apart = np.sqrt(np.maximum(squares[:, None] + squares[None] - 2 * entries @ entries.T, 0))
    # Rounding is far below this share of the largest square at hand.
    slack = 1e-9 * (squares.max() + np.einsum("ij,ij->i", points, points).max() + 1)
    found = Owned(np.empty(len(points), np.int64), np.zeros(entries.shape, np.int64), np.zeros(len(entries), np.int64))
    opened = np.zeros(len(points), bool)
    # Of equal entries only the first can own a point.
    waiting = [(0, np.sort(np.unique(entries, axis=0, return_index=True)[1]))]
    while waiting:
        ball, listed = waiting.pop()
        scores = squares[listed] - 2 * (entries[listed] @ middles[ball])
        best = scores.argmin()
        listed = listed[scores - scores[best] <= 2 * (radius[ball] * (1 + 1e-9)) * apart[listed, listed[best]] + slack]
        begin, end = first[ball], last[ball]
        if len(listed) == 1:
            found.entry[begin:end] = listed[0]
            found.total[listed[0]] += totals[ball]
            found.count[listed[0]] += end - begin
        elif right[ball]:
            waiting += [(right[ball], listed), (ball + 1, listed)]
        else:
            away = squares[listed] - 2 * (points[begin:end] @ entries[listed].T)
            found.entry[begin:end] = listed[away.argmin(axis=1)]
            opened[begin:end] = True
    entry, loose = found.entry[opened], points[opened]
    found.count += np.bincount(entry, minlength=len(entries))
    for position in range(width):
        found.total[:, position] += np.bincount(entry, loose[:, position], len(entries)).astype(np.int64)
    return found


def _blocks(vectors: DataFrame, parts: int) -> DataFrame:
    """Blocks of vectors, each with its keys and one tree for every part; written once and read in every round."""
    def built(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def block() -> pa.RecordBatch:
            table = pa.Table.from_batches(held).combine_chunks()
            keys, lists = table.column("key").combine_chunks(), table.column("point").combine_chunks()
            points = lists.flatten().to_numpy().reshape(len(keys), -1).astype(np.float64)
            every = np.arange(len(keys))
            trees = [flattened(grow(part, every), part) for part in np.split(points, parts, axis=1)]
            # Whole numbers up to now held as doubles.
            trees = [{name: np.asarray(values).astype(TREE_TYPE.field(name).type.value_type.to_pandas_dtype()) for name, values in t.items()} for t in trees]
            return pa.record_batch({"keys": pa.ListArray.from_arrays(pa.array([0, len(keys)], pa.int32()), keys),
                                    "trees": pa.array([trees], pa.list_(TREE_TYPE))})

        for batch in batches:
            held.append(batch)
            if sum(b.num_rows for b in held) >= BLOCK_ROWS:
                yield block()
                held = []
        if sum(b.num_rows for b in held):
            yield block()

    tree = ",".join(f"{name}:array<{kind}>" for name, kind in TREE_FIELDS.items())
    made = map_batches(vectors, built, f"keys array<{vectors.schema['key'].dataType.simpleString()}>, trees array<struct<{tree}>>")
    path = fresh_folder(vectors.sparkSession, "vector-trees")
    made.write.option("parquet.block.size", ROW_GROUP_BYTES).parquet(path)
    return vectors.sparkSession.read.schema(made.schema).parquet(path)


def _trees(batch: pa.RecordBatch, block: int) -> list[dict[str, np.ndarray]]:
    trees = batch.column("trees")[block].values
    return [{name: trees.field(name)[part].values.to_numpy() for name in TREE_FIELDS} for part in range(len(trees))]


def _new_entries(blocks: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Each entry replaced by the mean of its points, rounded down; entries without any stay.

    Tasks add up their own blocks; the driver gets one row for each entry.
    """
    parts, size, width = codebooks.shape

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, count = np.zeros(codebooks.shape, np.int64), np.zeros((parts, size), np.int64)
        for batch in batches:
            for block in range(batch.num_rows):
                for part, tree in enumerate(_trees(batch, block)):
                    found = nearest(tree, codebooks[part])
                    total[part] += found.total
                    count[part] += found.count
        part, entry = np.nonzero(count)
        yield pa.record_batch({"part": pa.array(part, pa.int32()), "entry": pa.array(entry, pa.int32()), "count": pa.array(count[part, entry]),
                               **{f"at{i}": pa.array(total[part, entry, i]) for i in range(width)}})

    positions = [f"at{i}" for i in range(width)]
    schema = ", ".join(["part int", "entry int", "count bigint", *(f"{name} bigint" for name in positions)])
    sums = map_batches(blocks, summed, schema).groupBy("part", "entry").agg(*(F.sum(name).alias(name) for name in ["count", *positions])).toArrow()
    replaced = codebooks.copy()
    if sums.num_rows:
        part, entry, count = (sums.column(name).to_numpy() for name in ("part", "entry", "count"))
        for i, name in enumerate(positions):
            replaced[part, entry, i] = sums.column(name).to_numpy() // count
    return replaced


def whole_vectors(vectors: DataFrame, scale: int) -> DataFrame:
    """``key`` and ``point``: the embedding's components times ``scale``, rounded down.

    Vectors that are null or have null or non-finite components are left out. A
    component too large for exact distances stops the job.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    checked = F.transform(whole, lambda x: F.when(F.abs(x) < MOST, x.cast("int")).otherwise(
        F.raise_error(F.lit(f"a component times {scale} is {MOST} or more")).cast("int")))
    return vectors.where(F.col("embedding").isNotNull() & finite).select("key", checked.alias("point"))


def compress(vectors: DataFrame, parts: int = 4, size: int = 256, rounds: int = 4, scale: int = 1024) -> tuple[DataFrame, np.ndarray]:
    """Code every vector of ``vectors`` (``key``, ``embedding``) by its nearest codebook entries.

    Returns ``key``, ``entries`` (one index for each part) and ``error`` (the
    squared distance) for every vector that :func:`whole_vectors` keeps, and the
    codebooks as an array by part, entry and position. Codebooks begin as the
    vectors with the smallest keys, so there are fewer entries if there are
    fewer vectors; repeated rows and keys all count. The vector with the smallest key sets the length, which
    ``parts`` must divide; vectors of another length are left out. Without any
    vector both results are empty.
    """
    kept = saved(whole_vectors(vectors, scale), "whole-vectors")
    length = F.size("point")
    least = kept.orderBy("key", "point").select(length).first()
    if least is not None and least[0] % parts:
        raise ValueError(f"vectors of {least[0]} components do not divide into {parts} equal parts")
    kept = kept.where(length == (least[0] if least else 0))
    start = [row[0] for row in kept.orderBy("key", "point").limit(size).select("point").collect()]
    codebooks = np.array(start, np.int64).reshape(len(start), parts, -1 if start and start[0] else 0).transpose(1, 0, 2).copy()
    schema = f"key {kept.schema['key'].dataType.simpleString()}, entries array<int>, error bigint"
    if not codebooks.size:
        return kept.sparkSession.createDataFrame([], schema), codebooks
    blocks = _blocks(kept, parts)
    for _ in range(rounds):
        codebooks = _new_entries(blocks, codebooks)

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in range(batch.num_rows):
                keys = batch.column("keys")[block].values
                entries, error = np.empty((len(keys), parts), np.int32), np.zeros(len(keys), np.int64)
                for part, tree in enumerate(_trees(batch, block)):
                    entry = nearest(tree, codebooks[part]).entry
                    away = tree["point"].reshape(len(keys), -1) - codebooks[part][entry]
                    entries[tree["row"], part] = entry
                    error[tree["row"]] += (away * away).sum(axis=1)
                offsets = pa.array(np.arange(0, entries.size + 1, parts), pa.int32())
                yield pa.record_batch({"key": keys, "entries": pa.ListArray.from_arrays(offsets, pa.array(entries.ravel())), "error": pa.array(error)})

    return map_batches(blocks, coded, schema), codebooks


def embedding_codes(spark: SparkSession, tables: str) -> DataFrame:
    """Four-byte codes of all embeddings, each vector's error and the error of all vectors with its label."""
    vectors = spark.read.parquet(f"{tables}/embeddings.parquet").select(F.struct("vec_id", "label").alias("key"), "embedding")
    codes, codebooks = compress(vectors)
    coded = saved(codes.select("key.*", "entries", "error"), "vector-codes")
    by_label = coded.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    digits = F.transform("entries", lambda entry: F.lpad(F.lower(F.hex(entry)), 2, "0"))
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("_label"))).select(
        "vec_id", F.array_join(digits, "").alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )
