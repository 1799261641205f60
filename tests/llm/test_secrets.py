"""Secret spans of whole tables against plain regular expressions; all credentials here are made up for the test."""

from __future__ import annotations

import hashlib
import random
import re
import time

import pytest
from pyspark.sql import functions as F

from flowtally.llm.secret_scan import document_secrets, scan_secrets

KINDS = (
    ("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    ("hex", r"[0-9a-f]+", 0, 24),
)


def plain(text: str | None) -> tuple:
    """Counts of each kind and the hash of all base spans."""
    found = [
        (m.start(), order, name, m.end())
        for order, (name, pattern, group, least) in enumerate(KINDS)
        for m in re.finditer(pattern, text or "") if len(m.group(group)) >= least
    ]
    joined = ",".join(f"{name}:{start}:{end}" for start, _, name, end in sorted(found))
    return (*(sum(f[1] == i for f in found) for i in range(3)), hashlib.sha256(joined.encode()).hexdigest())


@pytest.fixture()
def texts():
    r = random.Random(11)
    parts = ["password: hunter22", "PASSWD='abc'", "api_key=a.b-c_d/e+f", "token : \"0123456789abcdef0123456789abcdef\"", "AKIA" + "Q7" * 9,
             "AKIAshort", "deadbeef" * 4, "deadbeef", "é🙂", "plain words", "\n", "secret=secret=secret", "AbCdEfGhIj0123456789xyz"]
    return [None, "", *(" ".join(r.choice(parts) for _ in range(r.randint(1, 30))) for _ in range(150)), *["token=copied99"] * 40]


def test_every_document_matches_plain_patterns(spark, scratch, texts):
    rows = [(i, t, f"s{i % 3}" if i % 7 else None, "clash") for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id bigint, text string, source string, spans string").write.parquet(f"{scratch}/documents.parquet")
    found = {r.doc_id: r for r in document_secrets(spark, scratch).collect()}
    assert {i: (r.n_assign, r.n_access, r.n_hex, r.base_sha256) for i, r in found.items()} == {i: plain(t) for i, t, *_ in rows}
    for i, text, *_ in rows:
        spans = [s.split(":") for s in found[i].spans.split(",") if s]
        base = [(int(a), int(b)) for name, a, b in spans if name != "bare"]
        bare = [(m.start(), m.end()) for m in re.finditer("AbCdEfGhIj0123456789xyz", text or "")]
        apart = [b for b in bare if not any(s < b[1] and b[0] < e for s, e in base)]
        assert [(int(a), int(b)) for name, a, b in spans if name == "bare"] == apart
    spark.createDataFrame([], "doc_id bigint, text string, source string").write.parquet(f"{scratch}/none/documents.parquet")
    assert document_secrets(spark, f"{scratch}/none").count() == 0


def test_a_text_full_of_secrets(spark):
    frame = spark.range(1).select(
        F.col("id").alias("key"), F.repeat(F.lit("token=abcdef12 "), 60_000).alias("text"), F.lit("r").alias("repository"), F.lit("o").alias("owner")
    )
    begun = time.monotonic()
    spans = scan_secrets(frame).first().spans
    assert len(spans) == 60_000 and (spans[-1].start, spans[-1].end) == (15 * 59_999, 15 * 59_999 + 14)
    assert time.monotonic() - begun < 60
