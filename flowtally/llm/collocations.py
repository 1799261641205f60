"""Mine phrases whose words come together far more often than by chance.

Every task counts the phrases of its share of the texts. The counts of all
shares are summed by ranges of the sorted phrases, so phrases with a common
beginning meet in one place and a very common beginning is divided among many.
A few texts are counted beforehand to place the limits of these ranges; they
decide only how evenly the work is spread.
What is frequent goes, still in order, into count transducers, one for each
stretch of the order. A phrase is judged by cutting it in two: its parts are
looked up in the transducers.

No part of a frequent phrase is rarer than the phrase. Single words are
therefore counted first, then pairs of frequent words, then longer phrases of
frequent pairs. This is tested in a table of fixed size that can take a rare part for a
frequent one but never the reverse: it saves work and changes no result.
"""

from __future__ import annotations

import pickle
from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowtally.llm.transducer import Transducer
from flowtally.llm.words import FOLD, Texts, mixed, text_slices
from flowtally.llm.work import map_batches, saved

MARKS = b".,;:!?\n\v\f\r"
BETWEEN = b" \t"
IS_MARK = np.isin(np.arange(256), list(MARKS))
IN_WORD = ~np.isin(np.arange(256), list(MARKS + BETWEEN))

LONGEST = 5
# Phrases that a task holds before it passes them on, and phrases of one transducer.
HELD_PHRASES = 600_000
TRANSDUCER_PHRASES = 100_000
# Bits in a table of frequent words or pairs.
TABLE_BITS = 1 << 24
# Texts counted to place the limits between ranges, ranges for each shuffle partition, and phrases looked at for each range.
PROBED_TEXTS = 2_000
RANGES_PER_PARTITION = 6
PROBED_PHRASES = 4

COUNTS = "range int, lang string, phrase string, words int, n bigint"

# The first phrase of each range but the lowest, as language and phrase in UTF-8.
Limits = Sequence[tuple[bytes, bytes]]


def _places(hashes: np.ndarray, words: int) -> np.ndarray:
    """The place in a table of every word, or of every pair of neighbouring words."""
    return (hashes if words == 1 else mixed(hashes[:-1] * np.uint64(3) + hashes[1:])) & np.uint64(TABLE_BITS - 1)


@dataclass
class Frequent:
    """A table of frequent phrases of one or two words, eight places to a byte."""

    words: int
    table: np.ndarray

    def may_join(self, hashes: np.ndarray) -> np.ndarray:
        """Whether each word and the next can stand together in a frequent phrase."""
        place = _places(hashes, self.words).astype(np.int64)
        found = (self.table[place >> 3] >> (7 - (place & 7)) & 1).astype(bool)
        return found if self.words == 2 else found[:-1] & found[1:]


def _count_phrases(texts: Texts, langs: np.ndarray, lengths: Sequence[int], frequent: Frequent | None) -> Iterator[tuple[np.ndarray, pa.Array, int, np.ndarray]]:
    """For each length: languages, phrases, the length, and how often each phrase occurs.

    Phrases are told apart by numbers that stand for their exact words.
    """
    starts, ends = texts.pieces(MARKS + BETWEEN)
    if not len(starts):
        return
    offsets = np.concatenate(([0], np.cumsum(ends - starts)))
    letters = FOLD[texts.data[IN_WORD[texts.data]]]
    coded = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(letters)]).dictionary_encode()
    word, vocabulary = coded.indices.to_numpy().astype(np.int64), coded.dictionary.cast(pa.large_string())
    text = np.searchsorted(texts.offsets, starts, "right") - 1
    marks = np.concatenate(([0], np.cumsum(IS_MARK[texts.data])))
    together = (text[1:] == text[:-1]) & (marks[starts[1:]] == marks[ends[:-1]])
    if frequent is not None:
        together &= frequent.may_join(texts.hashes(starts, ends))
    at, number = np.arange(len(word)), langs[text]
    for length in range(1, max(lengths) + 1):
        if length > 1:
            goes_on = at + length - 1 < len(word)
            goes_on[goes_on] = together[at[goes_on] + length - 2]
            at, number = at[goes_on], number[goes_on]
        if not len(at):
            return
        _, first, number, n = np.unique(number * len(vocabulary) + word[at + length - 1], return_index=True, return_inverse=True, return_counts=True)
        if length in lengths:
            found = [vocabulary.take(pa.array(word[at[first] + k])) for k in range(length)]
            yield langs[text[at[first]]], pc.binary_join_element_wise(*found, pa.scalar(" ", pa.large_string())), length, n


def _ranges(phrases: pa.Table, limits: Limits) -> np.ndarray:
    """The range that each of the sorted ``phrases`` lies in."""
    lang, phrase = phrases.column("lang"), phrases.column("phrase")
    places = range(len(phrases))
    starts = [bisect_left(places, limit, key=lambda i: (lang[i].as_py().encode(), phrase[i].as_py().encode())) for limit in limits]
    return np.searchsorted(starts, places, "right").astype(np.int32)


def _shares(texts: DataFrame, lengths: Sequence[int], frequent: Frequent | None = None, limits: Limits = ()) -> DataFrame:
    """Phrase counts of every task's share of ``texts`` (``lang``, ``text``); a phrase may have several rows."""
    def summed(held: list[pa.Table]) -> pa.Table:
        total = pa.concat_tables(held).group_by(["lang", "phrase", "words"]).aggregate([("n", "sum")])
        # In order, neighbours begin alike and take little room on their way to the ranges.
        return total.rename_columns(["lang", "phrase", "words", "n"]).sort_by([("lang", "ascending"), ("phrase", "ascending")])

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.Table] = []
        for batch in batches:
            langs = batch.column("lang").dictionary_encode()
            at = 0
            for texts in text_slices(batch.column("text"), FOLD):
                here = langs.indices.to_numpy()[at:at + len(texts)].astype(np.int64)
                at += len(texts)
                for lang, phrase, length, n in _count_phrases(texts, here, lengths, frequent):
                    held.append(pa.table({"lang": langs.dictionary.take(pa.array(lang)).cast(pa.string()), "phrase": phrase,
                                          "words": pa.array(np.full(len(n), length, np.int32)), "n": pa.array(n.astype(np.int64))}))
            if sum(t.num_rows for t in held) > HELD_PHRASES:
                held = [summed(held)]
                if held[0].num_rows > HELD_PHRASES // 2:
                    yield from _passed_on(held.pop(), limits)
        if held:
            yield from _passed_on(summed(held), limits)

    return map_batches(texts, counted, COUNTS)


def _passed_on(phrases: pa.Table, limits: Limits) -> Iterator[pa.RecordBatch]:
    ranged = phrases.add_column(0, "range", pa.array(_ranges(phrases, limits)))
    for batch in ranged.to_batches(max_chunksize=50_000):
        yield batch.set_column(2, "phrase", batch.column(2).cast(pa.string()))


def _limits(few: DataFrame, lengths: Sequence[int], frequent: Frequent | None = None) -> Limits:
    """Limits that divide the phrases of a ``few`` texts evenly; the driver gets a fixed number of phrases for each range."""
    ranges = RANGES_PER_PARTITION * int(few.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    phrases = _shares(few, lengths, frequent).select("lang", "phrase").distinct()
    probed = phrases.orderBy(F.xxhash64("lang", "phrase"), "lang", "phrase").limit(PROBED_PHRASES * ranges).collect()
    return sorted((r.lang.encode(), r.phrase.encode()) for r in probed)[PROBED_PHRASES - 1::PROBED_PHRASES]


def _united(shares: DataFrame, least: int) -> DataFrame:
    """The shares' counts summed by ranges of the sorted phrases; phrases found ``least`` times or more."""
    summed = shares.repartition("range").groupBy("range", "lang", "phrase", "words").agg(F.sum("n").alias("n"))
    return saved(summed.where(F.col("n") >= least).drop("range"), "frequent-phrases")


def _frequent(phrases: DataFrame, words: int) -> Frequent:
    """The table of ``phrases``, all of one or two ``words``; the driver gets at most a sixty-fourth of its size in rows."""
    def marked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(TABLE_BITS, bool)
        for batch in batches:
            for texts in text_slices(batch.column("phrase"), FOLD):
                # Places between the end of one phrase and the next do not count.
                table[_places(texts.hashes(*texts.pieces(BETWEEN)), words)[::words]] = True
        packed = np.packbits(table).view(np.int64)
        place = np.flatnonzero(packed)
        yield pa.record_batch({"place": pa.array(place, pa.int32()), "bits": pa.array(packed[place])})

    found = map_batches(phrases.select("phrase"), marked, "place int, bits bigint").groupBy("place").agg(F.bit_or("bits").alias("bits")).toArrow()
    packed = np.zeros(TABLE_BITS // 64, np.int64)
    packed[found.column("place").to_numpy()] = found.column("bits").to_numpy()
    return Frequent(words, packed.view(np.uint8))


def frequent_phrases(texts: DataFrame, least: int) -> tuple[DataFrame, DataFrame]:
    """All phrases of one to ``LONGEST`` words found ``least`` times or more, and the number of words by language."""
    few = saved(texts.sample(min(1.0, PROBED_TEXTS / max(1, texts.count())), seed=1), "probed-texts")

    def shares(lengths: Sequence[int], frequent: Frequent | None = None) -> DataFrame:
        return _shares(texts, lengths, frequent, _limits(few, lengths, frequent))

    words = saved(shares((1,)), "word-shares")
    sizes = words.groupBy("lang").agg(F.sum("n").alias("size"))
    single = _united(words, least)
    pairs = _united(shares((2,), _frequent(single, 1)), least)
    longer = _united(shares(range(3, LONGEST + 1), _frequent(pairs, 2)), least)
    return single.unionByName(pairs).unionByName(longer), saved(sizes, "language-sizes")


def _transducers(phrases: DataFrame) -> DataFrame:
    """Count transducers over stretches of the sorted phrases: ``lang``, the ``first`` phrase and the ``machine``."""
    def built(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lang, first, machine = None, None, Transducer()

        def made() -> pa.RecordBatch:
            return pa.record_batch({"lang": [lang], "first": [first], "machine": pa.array([pickle.dumps(machine.finish())], pa.binary())})

        for batch in batches:
            for its, phrase, n in zip(*(batch.column(name).to_pylist() for name in ("lang", "phrase", "n"))):
                if machine.counts and (its != lang or len(machine.counts) >= TRANSDUCER_PHRASES):
                    yield made()
                    machine = Transducer()
                if not machine.counts:
                    lang, first = its, phrase
                machine.add(phrase, n)
        if machine.counts:
            yield made()

    ordered = phrases.select("lang", "phrase", "n").repartitionByRange("lang", "phrase").sortWithinPartitions("lang", "phrase")
    return saved(map_batches(ordered, built, "lang string, first string, machine binary"), "transducers")


def _look_up(parts: DataFrame, machines: DataFrame) -> DataFrame:
    """``parts`` (``lang``, ``part``, each once) with their counts ``f``.

    Each part goes to the transducer whose stretch holds it, so a task has one
    transducer and no more parts than that one has phrases. The driver gets one
    phrase for each transducer.
    """
    firsts = sorted((r.lang, r.first) for r in machines.select("lang", "first").collect())

    def dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = zip(*(column.to_pylist() for column in batch.columns[:2]))
            yield batch.append_column("stretch", pa.array([bisect_right(firsts, key) - 1 for key in keys], pa.int32()))

    def counts(asked: pa.Table, held: pa.Table) -> pa.Table:
        # The machine was written by this job.
        machine = pickle.loads(held.column("machine")[0].as_py())
        found = [machine.count(part) for part in asked.column("part").to_pylist()]
        return pa.table({"lang": asked.column("lang"), "part": asked.column("part"), "f": pa.array(found, pa.int64())})

    asked = map_batches(parts.select("lang", "part"), dealt, "lang string, part string, stretch int")
    held = map_batches(machines.select("lang", "first", "machine"), dealt, "lang string, first string, machine binary, stretch int")
    return asked.groupBy("stretch").cogroup(held.groupBy("stretch")).applyInArrow(counts, "lang string, part string, f bigint")


def _words(words: Column, start: Column | int, length: Column | int) -> Column:
    return F.array_join(F.slice(words, start, length), " ")


def collocations(texts: DataFrame, least: int = 100, best: int = 2000) -> DataFrame:
    """The ``best`` phrases of each language of ``texts`` (``lang``, ``text``) by how far their words belong together.

    A phrase has 2 to ``LONGEST`` words within a piece of text between marks and
    line ends, and occurs ``least`` times or more (``a``). Its score is 1000 times the
    number of times it would be expected once, from the counts ``l`` and ``r`` of its two parts and
    the language's ``n`` words, for the cut that scores lowest. Phrases that occur only inside a longer one
    are left out. Null texts are empty, a null language is ``und``, and repeated rows count.
    """
    named = texts.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    phrases, sizes = frequent_phrases(named, least)
    words = F.split("phrase", " ")
    candidates = phrases.where("words > 1").select("lang", "phrase", "words", F.col("n").alias("a"))
    cuts = saved(
        candidates.select("*", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("cut")).select(
            "*", _words(words, 1, F.col("cut")).alias("left"), _words(words, F.col("cut") + 1, F.col("words")).alias("right")
        ), "phrase-cuts")
    parts = cuts.select("lang", F.explode(F.array("left", "right")).alias("part")).distinct()
    counts = saved(_look_up(parts, _transducers(phrases)), "part-counts")
    counted = cuts.join(counts.toDF("lang", "left", "l"), ["lang", "left"]).join(counts.toDF("lang", "right", "r"), ["lang", "right"]).join(sizes, "lang")

    def exact(name: str) -> Column:
        return F.col(name).cast("decimal(19,0)")

    # Decimals hold the products, which can pass 64 bits.
    score = F.call_function("div", exact("a") * exact("size") * 1000, exact("l") * exact("r"))
    scored = counted.groupBy("lang", "phrase", "a", F.col("size").alias("n")).agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("cut"))
    inner = F.flatten(F.transform(
        F.sequence(F.lit(2), F.col("words") - 1),
        lambda length: F.transform(F.sequence(F.lit(1), F.col("words") - length + 1), lambda start: _words(words, start, length)),
    ))
    around = candidates.where("words > 2").select("lang", F.explode(inner).alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    free = scored.join(around, ["lang", "phrase"], "left").where(F.col("longer").isNull() | (F.col("longer") < F.col("a")))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = free.select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score").withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= best).select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, tables: str) -> DataFrame:
    """The phrases of all documents whose words belong together most, by language."""
    return collocations(spark.read.parquet(f"{tables}/documents.parquet").select("lang", "text"))
