"""Encode and decode texts with a SentencePiece BPE model, many words at once.

Text is cut before each run of spaces, which no piece of such a model crosses.
Words not met before are concatenated and indexed by a suffix array; a binary
search for every piece gives the range of places where it occurs, and with it
an edge from each of them. The edges, laid out by position, are then relaxed
in the order of the model's scores: in every word the best edge that joins two
neighbouring symbols replaces them, until none is left. The ids are the same as
the SentencePiece library's.
"""

from __future__ import annotations

import heapq
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from flowtally.llm.words import Texts, text_slices
from flowtally.llm.work import map_batches

SPACE = "▁"
MODEL_FILE = "piece_bpe_32k.model"
KNOWN_WORDS = 600_000  # kept between batches, about 25 MB
LONG_WORD = 64  # characters; longer ones are merged with a heap
NONE = np.iinfo(np.int64).max
PACKED = 5  # characters of 12 bits in one sort key


def ragged(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The indices ``starts[i] .. starts[i] + sizes[i] - 1`` for all i, one after another."""
    ends = np.cumsum(sizes)
    return np.repeat(starts - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)


class PieceModel:
    """Pieces of a SentencePiece BPE model with byte fallback, no normalisation and a leading space."""

    def __init__(self, serialized: bytes):
        model = SentencePieceProcessor(model_proto=serialized)
        ids = range(model.get_piece_size())
        self.text = [model.id_to_piece(i) for i in ids]
        special = [model.is_control(i) or model.is_unknown(i) or model.is_byte(i) for i in ids]
        plain = [i for i in ids if not special[i]]
        scores = np.array([model.get_score(i) for i in ids])
        # Equal scores must stay equal: the leftmost pair then goes first.
        self.rank = np.unique(-scores, return_inverse=True)[1].astype(np.int64)
        self.first_byte = model.piece_to_id("<0x00>")
        letters = sorted({c for i in plain for c in self.text[i]})
        if len(letters) >= 4095 or any(SPACE in self.text[i].lstrip(SPACE) for i in plain):
            raise ValueError("The model has pieces across spaces or too many characters for this encoder.")
        self.code = np.zeros(0x110000, np.int64)
        self.code[[ord(c) for c in letters]] = np.arange(1, len(letters) + 1)
        self.letter_id = np.full(0x110000, -1, np.int64)
        for i in plain:
            if len(self.text[i]) == 1:
                self.letter_id[ord(self.text[i])] = i
        self.long = np.array([i for i in plain if len(self.text[i]) > 1])
        self.sizes = np.array([len(self.text[i]) for i in self.long])
        self.most = int(self.sizes.max())
        codes = np.zeros((len(self.long), -(-self.most // PACKED) * PACKED), np.int64)
        for row, i in enumerate(self.long):
            codes[row, :self.sizes[row]] = self.code[[ord(c) for c in self.text[i]]]
        beyond = np.where(np.arange(codes.shape[1]) < self.sizes[:, None], codes, 4095)
        self.low, self.high = self._packed_rows(codes), self._packed_rows(beyond)
        decoded = [b"" if special[i] else self.text[i].replace(SPACE, " ").encode() for i in ids]
        for b in range(256):
            decoded[self.first_byte + b] = bytes([b])
        self.decoded = pa.array(decoded, pa.large_binary())

    @staticmethod
    def _packed_rows(codes: np.ndarray) -> np.ndarray:
        shifts = 12 * np.arange(PACKED - 1, -1, -1)
        return (codes.reshape(len(codes), -1, PACKED) << shifts).sum(axis=2)


def occurrence_edges(model: PieceModel, codes: np.ndarray) -> np.ndarray:
    """``edges[at, size]``: the piece of that size that occurs at each place of the text, or 0."""
    n, parts = len(codes), model.low.shape[1]
    padded = np.concatenate((codes, np.zeros(PACKED * (parts + 1), np.int64)))
    packed = np.zeros(n + PACKED * parts, np.int64)
    for k in range(PACKED):
        packed = (packed << 12) | padded[k:k + len(packed)]
    # Suffixes sorted by as many characters as the longest piece has: each turn doubles the sorted length.
    key, width = packed[:n], PACKED
    while True:
        suffixes = np.argsort(key)
        if width >= model.most:
            break
        ordered = key[suffixes]
        rank = np.zeros(n + width, np.int64)
        rank[suffixes] = np.concatenate(([1], 1 + np.cumsum(ordered[1:] != ordered[:-1])))
        key, width = rank[:n] * (n + 2) + rank[width:], 2 * width

    def first_place(wanted: np.ndarray, after: bool) -> np.ndarray:
        low, high = np.zeros(len(wanted), np.int64), np.full(len(wanted), n)
        while (open_ := low < high).any():
            middle = (low + high) // 2
            at = suffixes[np.minimum(middle, n - 1)]
            below, equal = np.zeros(len(wanted), bool), np.ones(len(wanted), bool)
            for part in range(parts):
                here = packed[at + PACKED * part]
                below |= equal & (here < wanted[:, part])
                equal &= here == wanted[:, part]
            goes_up = open_ & (below | equal if after else below)
            low = np.where(goes_up, middle + 1, low)
            high = np.where(open_ & ~goes_up, middle, high)
        return low

    begin, end = first_place(model.low, False), first_place(model.high, True)
    counts = end - begin
    edges = np.zeros((n, model.most + 1), np.uint16 if len(model.text) < 65536 else np.uint32)
    edges[suffixes[ragged(begin, counts)], np.repeat(model.sizes, counts)] = np.repeat(model.long, counts)
    return edges


def _relax_long(edges: np.ndarray, rank: np.ndarray, start: int, end: int) -> list[int]:
    """Symbol starts of one long word after all its merges."""
    most = edges.shape[1] - 1
    after, before = list(range(1, end - start + 1)), list(range(-1, end - start - 1))
    alive = [True] * (end - start) + [False]
    queue: list[tuple[int, int, int]] = []

    def offer(left: int) -> None:
        middle = after[left]
        if middle < end - start and after[middle] - left <= most and (piece := edges[start + left, after[middle] - left]):
            heapq.heappush(queue, (int(rank[piece]), left, after[middle]))

    for left in range(end - start):
        offer(left)
    while queue:
        _, left, stop = heapq.heappop(queue)
        middle = after[left]
        if not alive[left] or middle >= end - start or after[middle] != stop:
            continue
        alive[middle] = False
        after[left] = stop
        if stop < end - start:
            before[stop] = left
        offer(left)
        if before[left] >= 0:
            offer(before[left])
    return [start + at for at in range(end - start) if alive[at]]


def relax(edges: np.ndarray, rank: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Starts of the symbols that are left in all words, given where each word begins and the last ends."""
    n, most = int(bounds[-1]), edges.shape[1] - 1
    kept = np.ones(n, bool)
    sizes = np.diff(bounds)
    for word in np.flatnonzero(sizes > LONG_WORD):
        kept[bounds[word]:bounds[word + 1]] = False
        kept[_relax_long(edges, rank, int(bounds[word]), int(bounds[word + 1]))] = True
    short = np.flatnonzero((sizes > 1) & (sizes <= LONG_WORD))
    start = ragged(bounds[short], sizes[short])
    word = np.repeat(np.arange(len(short)), sizes[short])
    size = np.ones(len(start), np.int64)
    while len(start):
        joined = size[:-1] + size[1:]
        possible = (word[:-1] == word[1:]) & (joined <= most)
        piece = edges[start[:-1], np.where(possible, joined, 0)]
        cost = np.append(np.where(piece > 0, (rank[piece] << 32) + np.arange(len(piece)), NONE), NONE)
        firsts = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
        best = np.minimum.reduceat(cost, firsts)
        merges = best < NONE
        left = best[merges] & 0xFFFFFFFF
        size[left] += size[left + 1]
        kept[start[left + 1]] = False
        # Words without a merge are done.
        stays = np.repeat(merges, np.diff(np.append(firsts, len(start))))
        stays[left + 1] = False
        start, word, size = start[stays], word[stays], size[stays]
    return np.flatnonzero(kept)


class PieceEncoder:
    """Encodes Arrow columns; remembers the words it has met, up to ``KNOWN_WORDS``."""

    def __init__(self, serialized: bytes):
        self.model = PieceModel(serialized)
        self._forget()

    def _forget(self) -> None:
        self._hashes, self._words = np.empty(0, np.uint64), np.empty(0, np.int64)
        self._tokens, self._ends = np.empty(0, np.int32), np.zeros(1, np.int64)

    def encode_words(self, text: str, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words, given their concatenated text and their sizes in characters, and ids per word."""
        model = self.model
        points = np.frombuffer(text.replace(" ", SPACE).encode("utf-32-le"), np.uint32).astype(np.int64)
        bounds = np.concatenate(([0], np.cumsum(sizes)))
        edges = occurrence_edges(model, model.code[points])
        starts = relax(edges, model.rank, bounds)
        length = np.diff(np.append(starts, len(points)))
        ids = np.where(length > 1, edges[starts, np.minimum(length, model.most)], model.letter_id[points[starts]])
        # Characters without a piece become one id for each UTF-8 byte.
        unknown = np.flatnonzero(ids < 0)
        letters = points[starts[unknown]]
        counts = np.ones(len(ids), np.int64)
        counts[unknown] = 1 + (letters > 0x7F) + (letters > 0x7FF) + (letters > 0xFFFF)
        per_word = np.add.reduceat(counts, np.searchsorted(starts, bounds[:-1]))
        ids = np.repeat(ids, counts)
        data = np.frombuffer("".join(map(chr, letters)).encode(), np.uint8)
        ids[ragged((np.cumsum(counts) - counts)[unknown], counts[unknown])] = self.model.first_byte + data.astype(np.int64)
        return ids.astype(np.int32), per_word

    def _learn(self, texts: Texts, starts: np.ndarray, ends: np.ndarray, hashes: np.ndarray) -> None:
        raw = texts.data[ragged(starts, ends - starts)].tobytes()
        letters = np.concatenate(([0], np.cumsum((texts.data & 0xC0) != 0x80)))
        tokens, counts = self.encode_words(raw.decode(), letters[ends] - letters[starts])
        words = len(self._ends) - 1 + np.arange(len(hashes))
        self._tokens = np.concatenate((self._tokens, tokens))
        self._ends = np.concatenate((self._ends, self._ends[-1] + np.cumsum(counts)))
        order = np.argsort(merged := np.concatenate((self._hashes, hashes)), kind="stable")
        self._hashes, self._words = merged[order], np.concatenate((self._words, words))[order]

    def encode(self, column: pa.Array) -> pa.ListArray:
        """Token ids of every text; nulls and empty texts have none."""
        column = pc.fill_null(column.cast(pa.large_string()), "")
        column = pc.replace_substring(column, SPACE, " ")
        # The model puts a space before every text that is not empty.
        nothing, space = pa.scalar("", pa.large_string()), pa.scalar(" ", pa.large_string())
        column = pc.binary_join_element_wise(pc.if_else(pc.equal(column, nothing), nothing, space), column, nothing)
        ids, sizes = [np.empty(0, np.int32)], [np.empty(0, np.int64)]
        for texts in text_slices(column):
            space = texts.data == 32
            opens = space.copy()
            opens[1:] &= ~space[:-1]
            opens[texts.offsets[:-1][np.diff(texts.offsets) > 0]] = True
            starts = np.flatnonzero(opens)
            ends = np.append(starts[1:], len(texts.data)) if len(starts) else starts
            distinct, first, which = np.unique(texts.hashes(starts, ends), return_index=True, return_inverse=True)
            if len(self._hashes) + len(distinct) > KNOWN_WORDS:
                self._forget()
            new = ~np.isin(distinct, self._hashes, assume_unique=True)
            if new.any():
                self._learn(texts, starts[first[new]], ends[first[new]], distinct[new])
            words = self._words[np.searchsorted(self._hashes, distinct)][which] if len(starts) else np.empty(0, np.int64)
            counts = self._ends[words + 1] - self._ends[words]
            ids.append(self._tokens[ragged(self._ends[words], counts)])
            total = np.concatenate(([0], np.cumsum(counts)))
            sizes.append(np.diff(total[np.searchsorted(starts, texts.offsets)]))
        ends_ = np.concatenate(([0], np.cumsum(np.concatenate(sizes)))).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(ends_), pa.array(np.concatenate(ids)))

    def decode(self, tokens: pa.ListArray) -> pa.Array:
        """The texts of lists of ids, without the leading space; bytes that are no UTF-8 become U+FFFD."""
        tokens = tokens.cast(pa.large_list(pa.int32()))
        pieces = self.model.decoded.take(tokens.flatten())
        places = np.frombuffer(pieces.buffers()[1], np.int64)[pieces.offset:pieces.offset + len(pieces) + 1]
        data = memoryview(pieces.buffers()[2] or b"")
        ends = np.concatenate(([0], np.cumsum(pc.fill_null(pc.list_value_length(tokens), 0).to_numpy(zero_copy_only=False))))
        at = places[ends.astype(np.int64)]
        texts = (str(data[a:b], "utf-8", "replace") for a, b in zip(at[:-1], at[1:]))
        return pa.array([t[1:] if t.startswith(" ") else t for t in texts], pa.string())


_ENCODERS: dict[int, PieceEncoder] = {}


def _encoder(model) -> PieceEncoder:
    """One encoder for each Python worker, so that its known words serve later tasks too."""
    if model.value[0] not in _ENCODERS:
        _ENCODERS.clear()
        _ENCODERS[model.value[0]] = PieceEncoder(model.value[1])
    return _ENCODERS[model.value[0]]


def read_model(path: str | None = None) -> tuple[int, bytes]:
    """The model file's checksum and bytes; by default the BPE model in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE), "rb") as file:
        data = file.read()
    return hash(data), data


def encode_texts(documents: DataFrame, model_path: str | None = None) -> DataFrame:
    """``doc_id``, ``tokens`` and ``round_trip`` of every row of ``documents`` (``doc_id``, ``text``).

    ``round_trip`` says whether the tokens decode to the same text; it is false
    only for texts with the character that stands for a space in the model.
    Null and empty texts have no tokens.
    """
    model = documents.sparkSession.sparkContext.broadcast(read_model(model_path))

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(model)
        for batch in batches:
            tokens = encoder.encode(batch.column(1))
            same = pc.equal(encoder.decode(tokens), pc.fill_null(batch.column(1), ""))
            yield pa.record_batch({"doc_id": batch.column(0), "tokens": tokens, "round_trip": same})

    columns = documents.select(F.col("doc_id").cast("long"), "text")
    return map_batches(columns, encoded, "doc_id bigint, tokens array<int>, round_trip boolean")


def decode_tokens(tokens: DataFrame, model_path: str | None = None) -> DataFrame:
    """``doc_id`` and ``text`` of every row of ``tokens`` (``doc_id``, ``tokens``); null lists give empty texts."""
    model = tokens.sparkSession.sparkContext.broadcast(read_model(model_path))

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch({"doc_id": batch.column(0), "text": _encoder(model).decode(batch.column(1))})

    return map_batches(tokens.select(F.col("doc_id").cast("long"), "tokens"), decoded, "doc_id bigint, text string")


def document_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's token ids, their number and whether they decode to the same text."""
    encoded = encode_texts(spark.read.parquet(f"{tables}/documents.parquet"))
    return encoded.select("doc_id", F.size("tokens").cast("long").alias("n_tokens"), "tokens", "round_trip")
