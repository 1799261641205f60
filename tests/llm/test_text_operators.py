"""Each text operator against a plain version, on odd rows made up for the tests (secrets and toxic words too)."""

from __future__ import annotations

import gzip
import os
import random
import re
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from flowtally.llm import decontamination, jaccard, pieces, quality_model, quality_rules, toxicity, warc
from flowtally.llm.decontamination import find_passages
from flowtally.llm.secret_scan import redacted, scan_secrets
from flowtally.llm.sharding import balanced_shards
from flowtally.llm.url_rules import judge_urls
from flowtally.llm.words import text_slices
from flowtally.llm.work import saved

TEXT = "doc_id bigint, text string"


def prose(seed: int, words: int) -> str:
    r = random.Random(seed)
    return " ".join(r.choice("abcdefgh") + r.choice("aeiou") + r.choice("lmnrst") for _ in range(words))


@pytest.fixture(scope="module")
def documents(spark):
    """Near copies, repeated rows and ids, null and empty texts, one long text."""
    rows = [(i, prose(i // 3, 120) + f" x{i % 3}") for i in range(60)]
    rows += [(100, None), (101, ""), (102, " \t\n"), (103, "one"), (104, "ONE"), (105, "one two"), (None, prose(0, 120) + " x0")]
    rows += [(106, prose(99, 30_000)), (107, prose(99, 30_000) + " y"), (5, rows[5][1])]
    return saved(spark.createDataFrame(rows, TEXT).withColumn("set", F.lit("clash")), "test-documents")


def test_near_duplicates_match_all_pairs(spark, documents):
    rows = [(r.doc_id, r.text) for r in documents.collect()]
    sets = []
    for _, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets.append({tuple(words[i:i + 3]) for i in range(max(1, len(words) - 2))} if words else set())
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= 90 * len(sets[i] | sets[j]):
                group = [group[j] if g == group[i] else g for g in group]
    least = {g: min((rows[i][0] for i, h in enumerate(group) if h == g and rows[i][0] is not None), default=None) for g in group}
    expected = Counter((rows[i][0], len(sets[i]), least[group[i]]) for i in range(len(rows)))
    assert Counter(tuple(r) for r in jaccard.near_duplicates(documents).collect()) == expected
    assert jaccard.near_duplicates(documents.limit(0)).count() == 0


def test_large_regions_are_divided(spark, documents, monkeypatch):
    whole = sorted(jaccard.near_duplicates(documents).collect(), key=str)
    monkeypatch.setattr(jaccard, "REGION_SHINGLES", 150)
    assert sorted(jaccard.near_duplicates(documents).collect(), key=str) == whole


def test_large_groups_of_near_copies_stay_whole(spark, monkeypatch):
    """Copies drift away from the first text step by step, so that many lie beyond a link from any one pivot."""
    words = prose(7, 200).split()
    texts = []
    for i in range(120):
        texts.append(" ".join(words))
        words[(i * 37) % 200] = f"new{i}"
    texts += [" ".join(words[:60] + prose(i, 140).split()) for i in range(20)]
    rows = spark.createDataFrame(list(enumerate(texts)), TEXT)
    monkeypatch.setattr(jaccard, "REGION_SHINGLES", 3000)
    found = {r.doc_id: r.component_id for r in jaccard.near_duplicates(rows).collect()}
    sets = [{tuple(t[k:k + 3]) for k in range(len(t) - 2)} for t in (text.split() for text in texts)]
    expected = list(range(len(texts)))
    for i, own in enumerate(sets):
        for j in range(i):
            if 100 * len(own & sets[j]) >= 90 * len(own | sets[j]) and expected[i] != expected[j]:
                low, high = sorted((expected[i], expected[j]))
                expected = [low if e == high else e for e in expected]
    assert found == dict(enumerate(expected))
    assert set(expected[:120]) == {0}


def test_work_grows_with_a_group_not_its_square(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "REGION_SHINGLES", 1000)

    def compared(copies: int, others: int) -> int:
        """Rows that meet again after all but ``others`` sets of a region were linked to its pivot."""
        members = spark.range(copies + others).select(F.lit(0).cast("long").alias("pivot"), F.col("id").alias("set"), F.lit(100).cast("long").alias("n_shingles"))
        links = spark.range(1, copies).select(F.lit(0).cast("long").alias("a"), F.col("id").alias("b"))
        return jaccard._still_apart(members, links).count()

    assert compared(300, 0) == 0
    assert compared(400, 5) < 2.2 * compared(200, 5)


def test_long_words_do_not_collide():
    """Two words made up so that their running sums agree: each doubles by its own opposite."""
    one, two = b"a", b"b"
    while len(one) < 2048:
        one, two = one + two, two + one
    texts = next(text_slices(pa.array([f"{one.decode()} {two.decode()} {one.decode()}"])))
    first, second, third = texts.hashes(*texts.pieces(b" "))
    assert first == third != second


def test_shards_are_even_and_keep_links(spark):
    links = ["a"] * 30 + ["b"] * 5 + ["c"] * 2 + [None] * 66
    rows = saved(spark.createDataFrame(list(enumerate(links)), "row bigint, link string"), "test-links")
    found = balanced_shards(rows, 10).join(rows, "row").collect()
    sizes = Counter(r.shard for r in found)
    assert len(found) == 103 and sorted(sizes.values()) == [10] * 7 + [11] * 3
    assert {(r.shard, r.slot) for r in found} == {(s, i) for s, n in sizes.items() for i in range(n)}
    assert all(len({r.shard for r in found if r.link == link}) == 1 for link in "bc")
    assert balanced_shards(rows.limit(0), 3).count() == 0


@pytest.mark.parametrize("groups, size, single, split", [(42, 20, 160, 0), (50, 20, 0, 0), (143, 7, 0, 9)])
def test_shards_keep_links_with_little_room(spark, groups, size, single, split):
    links = [i % groups for i in range(groups * size)] + [None] * single
    rows = saved(spark.createDataFrame(list(enumerate(links)), "row bigint, link int"), "test-links")
    found = balanced_shards(rows, 10).join(rows, "row").collect()
    sizes = Counter(r.shard for r in found)
    assert sum(sizes.values()) == len(links) and max(sizes.values()) - min(sizes.values()) <= 1
    assert {(r.shard, r.slot) for r in found} == {(s, i) for s, n in sizes.items() for i in range(n)}
    assert sum(n > 1 for n in Counter(link for link, _ in {(r.link, r.shard) for r in found if r.link is not None}).values()) <= split


def test_passages_in_words_and_original_positions(spark):
    question = prose(1, 20)
    docs = [(1, f"Look: {question.upper().replace(' ', ' -- ')}!"), (2, prose(1, 12)), (3, "What? yes."), (4, None), (5, ""), (6, f"é{question}")]
    items = [(7, question), (8, "what yes"), (None, "look"), (9, None), (9, "")]
    found = {r.doc_id: r for r in find_passages(
        spark.createDataFrame(docs, TEXT), spark.createDataFrame(items, "item_id int, text string")).collect()}
    assert (found[1].n_words, found[1].n_hit, found[1].items) == (21, 21, ["7"])
    assert docs[0][1][found[1].spans[0].start:found[1].spans[0].end] == docs[0][1][:-1]
    assert (found[2].n_hit, found[3].n_hit, found[3]["items"], found[6].n_hit) == (0, 2, ["8"], 19)
    assert found[4].n_words == found[5].n_words == 0


def test_large_benchmarks_are_scanned_in_parts(spark, monkeypatch):
    long = prose(3, 200)
    docs = [(1, prose(1, 40) + ". " + prose(2, 40)), (1, long.replace(" ", ", ")), (None, prose(2, 30)), (3, prose(4, 50)), (4, None), (5, "")]
    documents = spark.createDataFrame(docs, TEXT).repartition(3)
    items = [(i, prose(i, 40)) for i in (1, 2)] + [(3, long), (1, prose(2, 25)), (None, prose(4, 20)), (7, "no such words")]
    benchmark = spark.createDataFrame(items, "item_id int, text string")
    whole = sorted(find_passages(documents, benchmark).collect(), key=str)
    assert sorted(r.n_hit for r in whole) == [0, 0, 20, 30, 80, 200]
    monkeypatch.setattr(decontamination, "MAX_BENCHMARK_BYTES", 150)
    assert sorted(find_passages(documents, benchmark).collect(), key=str) == whole


def test_url_rules(spark):
    urls = ["http://a.example.org/en/12?x", "https://example.org/en/2", "http://EXAMPLE.com#/", "http://notexample.org/en/1", None, "no url", "http://a.example.org/en/12?x"]
    rules = spark.createDataFrame([("example.org/", "allow"), ("example.org/en/1", "block"), ("example.com", "block"), ("example.com", "allow"), (None, "block")], "rule string, verdict string")
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id int, url string").withColumn("rule", F.lit("clash"))
    found = {r.page_id: (r.host, r.rule, r.verdict) for r in judge_urls(pages, rules).collect()}
    assert found == {
        0: ("a.example.org", "example.org/en/1", "block"), 1: ("example.org", "example.org/", "allow"), 2: ("example.com", "example.com", "block"),
        3: ("notexample.org", None, "allow"), 4: ("", None, "allow"), 5: ("", None, "allow"), 6: ("a.example.org", "example.org/en/1", "block"),
    }
    assert judge_urls(pages, rules.limit(0)).where("rule is null").count() == len(urls)


def test_secrets_by_owner(spark):
    texts = [(1, "é password = 'hunter22' end", "r1", "o1"), (2, "password=hunter22", "r2", "o2"), (3, "token: abcdef123", "r1", "o1"),
             (4, "token: abc", "r1", "o1"), (5, None, None, None), (6, "AbCdEfGhIj0123456789xyz", "r3", "o3")]
    frame = spark.createDataFrame(texts, "key int, text string, repository string, owner string")
    found = scan_secrets(frame).join(frame, "key").select("key", redacted(F.col("text"), F.col("spans")).alias("text"))
    assert dict(found.collect()) == {1: "é [EXAMPLE]' end", 2: "[EXAMPLE]", 3: "[SECRET]", 4: "token: abc", 5: None, 6: "[SECRET]"}


def test_copied_bare_tokens_are_masked(spark):
    # The token is made up for the test.
    texts = [(i, f"see AbCdEfGhIj0123456789xyz {i}", f"r{i}", f"o{i}") for i in range(2)]
    frame = spark.createDataFrame(texts, "key int, text string, repository string, owner string")
    found = scan_secrets(frame).join(frame, "key").select("key", redacted(F.col("text"), F.col("spans")))
    assert dict(found.collect()) == {0: "see [EXAMPLE] 0", 1: "see [EXAMPLE] 1"}


def test_damaged_archives_are_salvaged(spark, scratch):
    pages = [(i, f"http://a/{i}", "same" if i % 2 else f"page {i} WARC/1.1\r\n") for i in range(6)] + [(9, None, None)]
    warc.write_archives(spark.createDataFrame(pages, "page_id bigint, url string, html string").coalesce(1), os.path.join(scratch, "w"))
    found = {r.record_id: r for r in warc.read_archives(spark, os.path.join(scratch, "w")).collect()}
    assert {i: found[f"<urn:page:{i}>"].record_type for i, *_ in pages} == {0: "response", 1: "revisit", 2: "response", 3: "revisit", 4: "response", 5: "response", 9: "response"}
    assert found["<urn:page:1>"].refers_to == "<urn:page:5>" and found["<urn:page:1>"].payload_bytes == 4
    path = next(os.path.join(scratch, "w", f) for f in os.listdir(os.path.join(scratch, "w")) if f.startswith("part-"))
    data = open(path, "rb").read()
    records = [data[e["offset"]:e["offset"] + e["length"]] for e in warc.salvage(data)]
    members = [gzip.compress(r) for r in records]
    for parts in (records, members):
        broken = parts[0] + b"noise" + parts[1] + parts[2][:-9] + parts[3] + parts[4][:40] + b"?" + parts[4][41:] + parts[5]
        entries = list(warc.salvage(broken))
        assert sum(e["length"] for e in entries) == len(broken)
        kept = [e["record_id"] for e in entries if "gap" not in e]
        assert [f"<urn:page:{i}>" for i in (0, 1, 3, 5)] == [k for k in kept if k != "<urn:page:4>"]
        assert sum("gap" in e for e in entries) >= 2
    assert list(warc.salvage(b"")) == []


def test_pieces_equal_the_library(spark, documents):
    model = SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL_FILE))
    r = random.Random(3)
    texts = ["".join(r.choice("abe th▁ \n-=é🙂") for _ in range(r.randint(0, 400))) for _ in range(100)] + ["-" * 500, " " * 90, None, ""]
    encoder = pieces.PieceEncoder(pieces.read_model()[1])
    found = encoder.encode(pa.array(texts))
    assert found.to_pylist() == [model.encode(t or "") for t in texts]
    assert encoder.decode(found).to_pylist() == [(t or "").replace("▁", " ") for t in texts]
    encoded = pieces.encode_texts(documents)
    assert encoded.where("round_trip").count() == documents.count()
    back = pieces.decode_tokens(encoded).collect()
    assert Counter(tuple(b) for b in back) == Counter((d.doc_id, d.text or "") for d in documents.collect())


def test_rule_counts(spark):
    texts = [(1, "a b c\n\na b c\n \n a b c x # %"), (2, None), (3, ""), (4, "é ü")]
    scored = quality_rules.score_quality(spark.createDataFrame(texts, TEXT), quality_rules.log_ratios(*[pa.array([0] * 65536).to_numpy()] * 2))
    assert {r[0]: tuple(r)[1:6] for r in scored.collect()} == {1: (12, 12, 2, 1, 9), 2: (0,) * 5, 3: (0,) * 5, 4: (2, 2, 0, 0, 0)}


def test_all_good_documents_are_trusted(spark, scratch):
    """With every document labelled as good, trusted text and corpus are the same and no text leans either way."""
    rows = spark.range(60_000).withColumnRenamed("id", "doc_id")
    rows.withColumn("text", F.concat(F.lit("word "), F.col("doc_id") % 5000)).write.parquet(f"{scratch}/documents.parquet")
    rows.withColumn("quality", F.lit(1)).write.parquet(f"{scratch}/labels.parquet")
    assert quality_rules.document_quality(spark, scratch).where("score = 0").count() == 60_000


def test_trusted_texts_stay_where_they_are_read(spark, scratch, capsys):
    # Made-up rows for the test, in files of several blocks, with repeated and missing ids.
    rows = spark.range(0, 150_000, 1, 3).select(
        F.when(F.col("id") % 1000 > 0, F.col("id") % 140_000).alias("doc_id"), F.concat(F.lit("text "), "id").alias("text"))
    rows.write.parquet(f"{scratch}/documents")
    good = spark.range(0, 200_000, 7).withColumnRenamed("id", "doc_id").union(spark.sql("select null union all select 7L"))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        found = quality_rules.trusted_texts(spark.read.parquet(f"{scratch}/documents"), good)
        texts = Counter(r.text for r in found.collect())
        capsys.readouterr()
        found.explain("formatted")
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert texts == Counter(f"text {i}" for i in range(150_000) if i % 1000 and i % 140_000 % 7 == 0)
    plan = capsys.readouterr().out
    assert ") Exchange" in plan and not re.search(r"\) Exchange\nInput \[\d+\]: \[[^\]]*text#", plan)


def test_classifiers_on_held_out_texts(spark):
    r = random.Random(5)
    rows = [(i, prose(i, 60) + (f" you {r.choice(['oaf', 'lout', 'knave'])}!" * 3 if i % 4 == 0 else ""), float(i % 4 == 0)) for i in range(800)]
    frame = saved(spark.createDataFrame(rows + [(900, None, 0.0), (901, "", 0.0)], TEXT + ", label double"), "test-labelled")
    learn, check = frame.where("doc_id % 5 < 3"), frame.where("doc_id % 5 >= 3 or doc_id >= 900")
    for scored in (toxicity.train(learn).score(check), quality_model.score(check, quality_model.train(learn))):
        found = scored.join(check, "doc_id").select(((F.col("score") >= 0.5) == (F.col("label") == 1)).cast("int").alias("right"), "score")
        row = found.agg(F.avg("right"), F.count("score"), F.min("score"), F.max("score")).first()
        assert row[0] > 0.95 and row[1] == check.count() and 0 <= row[2] <= row[3] <= 1
    assert toxicity.train(learn.where("label = 0")).score(check).agg(F.max("score")).first()[0] == 0
