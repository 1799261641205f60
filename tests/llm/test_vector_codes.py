"""Vector codes against plain k-means over all pairs, on odd vectors made up for the test."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest

from flowtally.llm import vector_codes
from flowtally.llm.vector_codes import embedding_codes

SCHEMA = "vec_id bigint, embedding array<float>, label int, code string, key int"


def plain(rows: list[tuple]) -> tuple[dict, str]:
    kept = sorted((r for r in rows if r[1] is not None and all(x is not None and np.isfinite(x) for x in r[1])), key=lambda r: r[0])
    points = np.floor(np.array([r[1] for r in kept], np.float32).astype(float) * 1024).astype(np.int64)
    codes, errors, books = [], np.zeros(len(kept), np.int64), []
    for part in np.split(points, 4, axis=1):
        book = part[:256].copy()
        for turn in range(5):
            away = ((part[:, None] - book[None]) ** 2).sum(axis=2)
            entry = away.argmin(axis=1)
            if turn < 4:
                for i in set(entry.tolist()):
                    book[i] = part[entry == i].sum(axis=0) // (entry == i).sum()
        codes.append(entry)
        errors += away.min(axis=1)
        books.append(book)
    labels: dict = {}
    for row, error in zip(kept, errors.tolist()):
        labels[row[2]] = labels.get(row[2], 0) + error
    found = {r[0]: ("".join(f"{c[i]:02x}" for c in codes), int(errors[i]), labels[r[2]]) for i, r in enumerate(kept)}
    return found, hashlib.sha256(",".join(map(str, np.concatenate(books).ravel().tolist())).encode()).hexdigest()


@pytest.mark.parametrize("n, block", [(1500, 4000), (900, 100), (40, 4000)])
def test_codes_equal_plain_rounds(spark, scratch, monkeypatch, n, block):
    r = np.random.default_rng(n)
    centres = r.normal(0, 1, (12, 16))
    vectors = (centres[r.integers(0, 12, n)] + r.normal(0, 0.1, (n, 16))).astype(np.float32)
    vectors[n // 2:n // 2 + n // 5] = vectors[3]
    rows = [(i * 3, v.tolist(), int(i % 4) or None, "clash", 1) for i, v in enumerate(vectors)]
    rows[7] = (21, None, 1, None, None)
    rows[9] = (27, [float("nan")] + rows[9][1][1:], 1, None, None)
    rows[11] = (33, [None] + rows[11][1][1:], 1, None, None)
    rows[13] = (39, [float("-inf")] + rows[13][1][1:], 1, None, None)
    monkeypatch.setattr(vector_codes, "BLOCK_ROWS", block)
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{scratch}/embeddings.parquet")
    found = embedding_codes(spark, scratch).collect()
    expected, digest = plain(rows)
    assert {f.vec_id: (f.code, f.error, f.label_error) for f in found} == expected and len(found) == len(expected)
    assert {f.codebooks_sha256 for f in found} == {digest}


def test_no_usable_vectors(spark, scratch):
    spark.createDataFrame([(1, None, 1, None, None)], SCHEMA).write.parquet(f"{scratch}/embeddings.parquet")
    assert embedding_codes(spark, scratch).count() == 0


def test_balls_are_owned_unopened(monkeypatch):
    """Well separated groups are added by their cached sums; no distance to a single point is worked out."""
    r = np.random.default_rng(1)
    centres = r.integers(-4000, 4000, (9, 4)).astype(float)
    points = np.repeat(centres, 50, axis=0) + r.integers(-3, 4, (450, 4))
    tree = {name: np.asarray(values).astype(np.int64 if name != "radius" else float)
            for name, values in vector_codes.flattened(vector_codes.grow(points, np.arange(450)), points).items()}
    opened = []
    monkeypatch.setattr(vector_codes.np, "bincount", lambda x, *a, f=np.bincount, **k: opened.append(len(x)) or f(x, *a, **k))
    found = vector_codes.nearest(tree, centres.astype(np.int64))
    assert found.count.tolist() == [50] * 9 and max(opened) == 0
    assert (found.entry == tree["row"] // 50).all()
