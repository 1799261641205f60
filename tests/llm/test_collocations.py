"""Phrase mining against plain counting, on texts made up for the test."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from flowtally.llm import collocations
from flowtally.llm.transducer import Transducer


def plain(rows: list[tuple], least: int, best: int) -> list[tuple]:
    f, n = Counter(), Counter()
    for lang, text in rows:
        lang = lang or "und"
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang] += len(words)
            f.update((lang, tuple(words[i:i + k])) for k in range(1, 6) for i in range(len(words) - k + 1))
    frequent = {key: a for key, a in f.items() if len(key[1]) > 1 and a >= least}
    inside = Counter()
    for (lang, words), a in frequent.items():
        for k in range(2, len(words)):
            for i in range(len(words) - k + 1):
                inside[lang, words[i:i + k]] = max(inside[lang, words[i:i + k]], a)
    found = []
    for (lang, words), a in frequent.items():
        if inside[lang, words] < a:
            score, _, left, right = min((1000 * a * n[lang] // (f[lang, words[:k]] * f[lang, words[k:]]), k, f[lang, words[:k]], f[lang, words[k:]]) for k in range(1, len(words)))
            found.append((lang, -score, -a, " ".join(words).encode(), left, right))
    ranked, place = [], Counter()
    for lang, score, a, phrase, left, right in sorted(found):
        place[lang] += 1
        if place[lang] <= best:
            ranked.append((lang, place[lang], phrase.decode(), -a, left, right, n[lang], -score))
    return ranked


@pytest.fixture(scope="module")
def texts():
    r = random.Random(2)
    words = ["New", "york", "city", "hall", "of", "the", "a", "été", "\x01x", "a\x01", "x-y", "🙂", "END"]
    chunks = ["New York City", "of the", "of the new york city hall", "a a a a", "the\tend", "the  end"]
    made = [("".join(r.choice([*words, *chunks]) + r.choice([" ", " ", " ", " ", ", ", "\n", ".", "\t"]) for _ in range(r.randint(0, 60)))) for _ in range(400)]
    return [(r.choice(["en", "en", "fr", None]), t) for t in made] + [("en", None), (None, ""), ("de", "!?"), ("en", "rare words " * 5000)]


@pytest.mark.parametrize("least, best, held, stretch", [(20, 2000, 1_000_000, 100_000), (5, 30, 100, 7), (100_000, 5, 100, 7)])
def test_phrases_equal_plain_counts(spark, monkeypatch, texts, least, best, held, stretch):
    monkeypatch.setattr(collocations, "HELD_PHRASES", held)
    monkeypatch.setattr(collocations, "TRANSDUCER_PHRASES", stretch)
    frame = spark.createDataFrame(texts, "lang string, text string").repartition(3)
    found = sorted(tuple(row) for row in collocations.collocations(frame, least, best).collect())
    assert found == plain(texts, least, best)


def test_no_documents(spark, scratch):
    spark.createDataFrame([], "doc_id bigint, lang string, text string, phrase string").write.parquet(f"{scratch}/documents.parquet")
    assert collocations.document_collocations(spark, scratch).count() == 0


def test_transducer_shares_endings():
    phrases = {f"{a} {b}": i for i, (a, b) in enumerate((a, b) for a in ("big", "old", "red") for b in ("barn", "house", "mouse"))}
    machine = Transducer()
    for phrase in sorted(phrases):
        machine.add(phrase, phrases[phrase])
    machine.finish()
    assert all(machine.count(phrase) == n for phrase, n in phrases.items())
    assert machine.count("big") is None and machine.count("red horse") is None and machine.count("") is None
    assert len(machine.states) < sum(map(len, phrases)) / 4
    with pytest.raises(ValueError):
        machine.add("a", 1)
