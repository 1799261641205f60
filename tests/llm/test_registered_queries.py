"""Whole-table text queries against plain versions, on odd rows made up for the test (addresses and toxic words too)."""

from __future__ import annotations

import base64
import gzip
import hashlib
import random
import re
import time
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from flowtally.llm import decontamination, quality_rules, sharding, url_rules, warc


def prose(seed: int, words: int) -> str:
    r = random.Random(seed)
    return " ".join(r.choice("abcdefgh") + r.choice("aeiou") + r.choice("lmnrst") for _ in range(words))


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    r = random.Random(4)
    items = [(i, prose(1000 + i, 30 + i)) for i in range(5)] + [(7, "only four words here"), (None, prose(1002, 20)), (8, None), (9, "?!")]
    texts = [None, "", " \n\t", "é", "One Two"] + [prose(i, r.randint(1, 400)) for i in range(60)] + [prose(3, 90)] * 5
    texts += [f"{prose(70 + i, 40)}, {items[i][1].upper()}" for i in range(5)] + ["a b c\na b c\n" * 30, "x $ # %\n" + prose(9, 60)]
    spark.createDataFrame([(i, t, "en", f"s{i % 3}", len(t or ""), "clash") for i, t in enumerate(texts)],
                          "doc_id bigint, text string, lang string, source string, n_chars bigint, rule string").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(items, "item_id int, text string").write.parquet(f"{folder}/benchmark.parquet")
    spark.createDataFrame([(i, i % 2, 0) for i in range(40)], "doc_id bigint, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    urls = ["http://a.example.org/en/12?x", "https://Example.org/es/#a", "x://org", "http://b.com/de/1", "http://com/fr/", None, "no url", "http://" + "a." * 5000 + "org/", "://"]
    pages = [(i, urls[i % len(urls)], r.choice(["same", "é" * 60_000, f"page {i}", "", None])) for i in range(60)]
    spark.createDataFrame(pages, "page_id bigint, url string, html string").write.parquet(f"{folder}/pages.parquet")
    return folder, texts, items, pages


def test_shards(spark, tables):
    found = {r.doc_id: r for r in sharding.document_shards(spark, tables[0]).collect()}
    texts = tables[1]
    assert {i: (r.size, r.text_crc32) for i, r in found.items()} == {
        i: (len((t or "").encode()) + 16, zlib.crc32((t or "").encode()) if t is not None else found[i].text_crc32) for i, t in enumerate(texts)}
    slots = defaultdict(list)
    for r in found.values():
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    sizes = [len(slots[i]) for i in range(40)]
    assert max(sizes) - min(sizes) <= 1


def test_contamination(spark, tables):
    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    expected = {}
    for i, text in enumerate(tables[1]):
        own, hit, ids = words(text), set(), set()
        for item, passage in tables[2]:
            of = words(passage)
            for window in {tuple(of[k:k + 13]) for k in range(max(1, len(of) - 12))} if of else ():
                for at in range(len(own) - len(window) + 1):
                    if tuple(own[at:at + len(window)]) == window:
                        hit.update(range(at, at + len(window)))
                        ids.update([] if item is None else [str(item)])
        expected[i] = (len(own), len(hit), len(ids), hashlib.sha256(",".join(sorted(ids)).encode()).hexdigest(), bool(hit) and 20 * len(hit) >= len(own))
    found = decontamination.contaminated_documents(spark, tables[0]).collect()
    assert {r.doc_id: (r.n_words, r.n_hit, r.n_items, r.items_sha256, r.contaminated) for r in found} == expected
    assert sum(e[4] for e in expected.values()) == 5


def test_url_verdicts(spark, tables):
    rules = [(*rule.partition("/"), verdict) for rule, verdict in url_rules.PAGE_RULES]
    begun = time.monotonic()
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_rules.page_verdicts(spark, tables[0]).collect()}
    # Hosts of thousands of labels take no longer than others.
    assert time.monotonic() - begun < 60
    for i, url, _ in tables[3]:
        rest = (url or "").partition("://")[2]
        host = re.match("[^/?#]*", rest)[0].lower()
        path = re.match("[^?#]*", rest[len(host):])[0]
        fits = [(len(h + s + p), h + s + p, verdict) for h, s, p, verdict in rules if (host == h or host.endswith("." + h)) and path.startswith(s + p)]
        assert found[i] == (host, path, *(max(fits)[1:] if fits else (None, found[i][3])))


def test_rule_counts(spark, tables):
    expected = {}
    for i, text in enumerate(tables[1]):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        windows = Counter(tuple(words[k:k + 3]) for k in range(len(words) - 2))
        repeated = {k + j for k in range(len(words) - 2) if windows[tuple(words[k:k + 3])] > 1 for j in range(3)}
        expected[i] = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated),
                       len(words) < 50 or 100 * len(repeated) > 50 * len(words))
    found = quality_rules.document_quality(spark, tables[0]).collect()
    assert {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) for r in found} == expected
    same = {r.score for r in found if tables[1][r.doc_id] == prose(3, 90)}
    assert len(same) == 1


def test_archived_pages(spark, tables, monkeypatch):
    monkeypatch.setattr(warc, "RECORDS_PER_ARCHIVE", 8)
    payloads = {i: (html or "").encode() for i, _, html in tables[3]}
    holder = {payload: max(i for i, p in payloads.items() if p == payload) for payload in payloads.values()}
    found = warc.archived_pages(spark, tables[0]).collect()
    assert {r.page_id: (r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in found} == {
        i: (len(p), base64.b32encode(hashlib.sha1(p).digest()).decode(), *(("response", None) if holder[p] == i else ("revisit", holder[p]))) for i, p in payloads.items()}
    # Larger pages share an archive with fewer others.
    large = Counter(r.archive for r in found if r.payload_bytes > 100_000)
    assert max(large.values()) <= 2 and max(Counter(r.archive for r in found).values()) <= 8


def test_many_gzip_members_take_time_in_proportion():
    record = b"WARC/1.1\r\nWARC-Type: resource\r\nWARC-Record-ID: <a>\r\nContent-Length: 2000\r\n\r\n" + random.Random(1).randbytes(2000) + b"\r\n\r\n"
    begun = time.monotonic()
    assert sum("gap" not in entry for entry in warc.salvage(gzip.compress(record) * 20_000)) == 20_000
    assert time.monotonic() - begun < 30


def test_pipeline_stages(spark, scratch):
    """Each stage takes out what it is for and leaves the rest as it was."""
    r = random.Random(8)
    question = prose(500, 40)
    clean = {i: prose(i, 80) for i in range(300)}
    toxic = {i: prose(i, 60) + f" you {r.choice(['oaf', 'lout', 'knave'])}, you fool!" * 4 for i in range(300, 400)}
    copies = {400: clean[5], 401: clean[6] + " end"}
    rows = clean | toxic | copies | {402: question + " so", 403: "token: abcdef12345 " + prose(403, 60), 404: None, 405: ""}
    documents = spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in rows.items()],
                                      "doc_id bigint, text string, lang string, source string, n_chars int")
    documents.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i in toxic)) for i in [*clean, *toxic]], "doc_id bigint, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, question)], "item_id int, text string").write.parquet(f"{scratch}/benchmark.parquet")
    stages = dict(corpus_pipeline.STAGES)
    left = lambda name: {d.doc_id: d.text for d in stages[name](spark, documents, scratch).select(documents.columns).collect()}
    assert left("toxicity").keys() == rows.keys() - toxic.keys()
    kept = left("near duplicates")
    assert not kept.keys() & copies.keys() and clean.keys() | {402, 403, 404, 405} <= kept.keys()
    assert left("benchmark decontamination").keys() == rows.keys() - {402}
    masked = left("secrets")
    assert masked[403] == "[SECRET] " + prose(403, 60) and {i: t for i, t in masked.items() if i != 403} == {i: t for i, t in rows.items() if i != 403}
    tokens = corpus_pipeline.run(spark, scratch)
    assert {d.doc_id for d in tokens.select("doc_id").collect()} == rows.keys() - toxic.keys() - copies.keys() - {402}
