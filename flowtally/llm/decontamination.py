"""Find benchmark passages in documents with one automaton over all of them.

Benchmark texts are normalised to lower-case words and cut into windows of 13
words; an Aho-Corasick automaton over all windows reads every document once and
reports each occurrence. A large benchmark gets several automata, one after the
other, and their hits are united. Hits are counted in words and mapped back to
positions in the original text.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterator
from itertools import chain

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowtally.llm.work import map_batches, saved

WINDOW_WORDS = 13
# Benchmark text in one automaton, which takes about 200 bytes for each of them in every Python worker.
MAX_BENCHMARK_BYTES = 2_500_000
OTHER_WORD = "\0\0"
# On UTF-8 bytes: digits, letters and everything beyond ASCII are words; A-Z becomes a-z.
NORMAL = bytes(
    b + 32 if 0x41 <= b <= 0x5A else b if 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A or b >= 0x80 else 0x20 for b in range(256)
)
# The same words in a text that is not yet in lower case.
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")

# Runs are hit words, numbered from ``first`` to before ``last``, with their positions in the original text.
RUN = [("first", pa.int32()), ("last", pa.int32()), ("start", pa.int32()), ("end", pa.int32())]
RESULT = pa.schema([
    ("row", pa.int64()), ("doc_id", pa.int64()), ("n_words", pa.int64()), ("items", pa.list_(pa.string())),
    ("runs", pa.list_(pa.struct(RUN))),
])
RUNS_DDL = "array<struct<first:int,last:int,start:int,end:int>>"
RESULT_DDL = f"row bigint, doc_id bigint, n_words bigint, items array<string>, runs {RUNS_DDL}"


def normal_words(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(NORMAL).split()


class PassageScanner:
    """The automaton over the windows of ``items``, pairs of an id and a text.

    Each word of the benchmark is a pair of letters to it, the first from one
    alphabet and the second from another, so that it has few nodes, none with
    many branches, and finds whole words only. All other words are one pair.
    """

    def __init__(self, items: list[tuple[str | None, str]], window: int = WINDOW_WORDS):
        texts = [(item, normal_words(text)) for item, text in items]
        vocabulary = dict.fromkeys(word for _, words in texts for word in words)
        base = math.isqrt(len(vocabulary)) + 1
        self.letters = {word: chr(1 + at // base) + chr(1 + base + at % base) for at, word in enumerate(vocabulary)}
        owners: dict[str, set[str]] = defaultdict(set)
        for item, words in texts:
            line = "".join([self.letters[word] for word in words])
            for at in range(0, max(1, len(line) - 2 * window + 1) if line else 0, 2):
                owners[line[at:at + 2 * window]].update([] if item is None else [item])
        self.automaton = ahocorasick.Automaton()
        shared: dict[frozenset[str], frozenset[str]] = {}
        while owners:
            passage, found = owners.popitem()
            ids = frozenset(found)
            self.automaton.add_word(passage, (len(passage) // 2, shared.setdefault(ids, ids)))
        if len(self.automaton):
            self.automaton.make_automaton()

    def scan(self, text: str | None) -> tuple[int, list[tuple[int, int]], set[str]]:
        """The number of words, the hit runs of words (end exclusive) and the items found."""
        words = normal_words(text)
        runs: list[tuple[int, int]] = []
        items: set[str] = set()
        if not words or not len(self.automaton):
            return len(words), runs, items
        letters = self.letters.get
        for last, (length, ids) in self.automaton.iter("".join([letters(word, OTHER_WORD) for word in words])):
            items |= ids
            # Matches come by their ends, so a longer window can reach back over earlier runs.
            end = last // 2 + 1
            start = end - length
            while runs and runs[-1][1] >= start:
                start = min(start, runs.pop()[0])
            runs.append((start, end))
        return len(words), runs, items


def _positions(text: str, runs: list[tuple[int, int]]) -> list[dict[str, int]]:
    words = [m.span() for m in WORD.finditer(text)]
    return [{"first": a, "last": b, "start": words[a][0], "end": words[b - 1][1]} for a, b in runs]


def _pieces(text: str, window: int) -> Iterator[tuple[str, int]]:
    """The words of ``text`` in pieces of ``MAX_BENCHMARK_BYTES``, with their bytes; every window is whole in one of them."""
    words = normal_words(text)
    begin = size = 0
    for at, word in enumerate(words):
        if size + len(word) + 1 > MAX_BENCHMARK_BYTES and at - begin >= window:
            yield b" ".join(words[begin:at]).decode(), size
            begin = at - window + 1
            size = sum(len(w) + 1 for w in words[begin:at])
        size += len(word) + 1
    if words:
        yield b" ".join(words[begin:]).decode(), size


def _parts(questions: DataFrame, window: int) -> Iterator[list[tuple[str | None, str]]]:
    """The benchmark in lists that fit into one automaton each; the driver holds one list at a time."""
    part: list[tuple[str | None, str]] = []
    total = 0
    for item, text in questions.toLocalIterator():
        for piece, size in _pieces(text, window):
            if part and total + size > MAX_BENCHMARK_BYTES:
                yield part
                part, total = [], 0
            part.append((item, piece))
            total += size
    if part:
        yield part


def _scan(documents: DataFrame, part: list[tuple[str | None, str]], window: int) -> DataFrame:
    """Words, items and hit runs of every row of ``documents`` (``row``, ``doc_id``, ``text``) for one part of the benchmark."""
    items = documents.sparkSession.sparkContext.broadcast(part)

    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = PassageScanner(items.value, window)
        for batch in batches:
            rows = []
            for row, doc, value in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2)):
                text = value.as_py()
                n_words, runs, found = scanner.scan(text)
                rows.append({
                    "row": row, "doc_id": doc, "n_words": n_words, "items": sorted(found),
                    "runs": _positions(text, runs) if runs else [],
                })
            yield pa.RecordBatch.from_pylist(rows, schema=RESULT)

    return map_batches(documents, scanned, RESULT_DDL)


def _united(runs: Column) -> Column:
    """``runs`` in order, those that overlap or touch made one."""
    def step(done: Column, run: Column) -> Column:
        last = F.get(done, F.size(done) - 1)
        both = F.struct(
            last["first"].alias("first"), F.greatest(last["last"], run["last"]).alias("last"),
            last["start"].alias("start"), F.greatest(last["end"], run["end"]).alias("end"),
        )
        return F.when(
            last["last"] >= run["first"], F.concat(F.slice(done, 1, F.size(done) - 1), F.array(both))
        ).otherwise(F.concat(done, F.array(run)))

    return F.aggregate(F.array_sort(runs), F.array().cast(RUNS_DDL), step)


def find_passages(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Per row of ``documents`` (``doc_id``, ``text``): words, hit words, items found and hit spans.

    ``benchmark`` has ``item_id`` and ``text``. For each ``MAX_BENCHMARK_BYTES``
    of its text all documents are read once. Null and empty texts have no words
    and no hits. An item without an id still hits but is not listed; items that
    share an id count as one. Spans are code points of the original text, end
    exclusive.
    """
    questions = benchmark.select(F.col("item_id").cast("string"), "text").where("text is not null")
    parts = _parts(questions, window)
    first, second = next(parts, []), next(parts, None)
    texts = documents.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), "text")
    if second is None:
        found = _scan(texts, first, window)
    else:
        # Row numbers have to be the same in every scan.
        texts = saved(texts, "passage-documents")
        found = saved(_scan(texts, first, window), "passage-hits")
        for part in chain([second], parts):
            found = found.unionByName(saved(_scan(texts, part, window).where(F.size("runs") > 0), "passage-hits"))
        found = found.groupBy("row", "doc_id", "n_words").agg(
            F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
            _united(F.flatten(F.collect_list("runs"))).alias("runs"),
        )
    return found.select(
        "doc_id", "n_words",
        F.aggregate("runs", F.lit(0).cast("long"), lambda n, run: n + run["last"] - run["first"]).alias("n_hit"), "items",
        F.transform("runs", lambda run: F.struct(run["start"].alias("start"), run["end"].alias("end"))).alias("spans"),
    )


def is_contaminated() -> Column:
    """At least one word in twenty belongs to a benchmark passage."""
    return (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))


def contaminated_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's overlap with the benchmark and whether it is contaminated."""
    found = find_passages(
        spark.read.parquet(f"{tables}/documents.parquet"), spark.read.parquet(f"{tables}/benchmark.parquet")
    )
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), is_contaminated().alias("contaminated"), "spans",
    )
