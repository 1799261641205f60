"""Hash the words of many texts at once, with NumPy over their UTF-8 bytes.

A word's hash is the difference of two running sums over the bytes before its
end and before its start, scaled back to position 0, so no Python code runs
per word. Sums of that kind can be made to agree for long words, so those are
hashed one by one. Hashes have 64 bits and depend on the word's bytes alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes handled at once; one longer text is handled alone.
SLICE_BYTES = 1_000_000
# Longest word whose hash comes from the running sums.
LONG_WORD = 64
SPACES = b" \t\n\v\f\r"
BASE = 0x9E3779B97F4A7C15
FOLD = np.arange(256, dtype=np.uint8)
FOLD[ord("A"):ord("Z") + 1] += 32
EXACT = np.arange(256, dtype=np.uint8)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over all bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


BYTE_VALUES = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64."""
    up, down = np.full(size, BASE, np.uint64), np.full(size, pow(BASE, -1, 2**64), np.uint64)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


class Texts:
    """Some texts as one byte array; ``offsets`` has where each begins and the end of the last."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, letters: np.ndarray = EXACT):
        self.data, self.offsets, self._letters = data, offsets, letters
        size = max(SLICE_BYTES, 1 << int(len(data)).bit_length()) + 1
        up, self._down = _powers(size)
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(BYTE_VALUES[letters][data] * up[:len(data)], out=self._sums[1:])

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def pieces(self, separators: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Starts and ends of the longest runs without a separator, none across texts."""
        inside = np.ones(256, bool)
        inside[list(separators)] = False
        kept = np.zeros(len(self.data) + 2, bool)
        kept[1:-1] = inside[self.data]
        opens, closes = kept[1:-1] & ~kept[:-2], kept[1:-1] & ~kept[2:]
        edges = self.offsets[(self.offsets > 0) & (self.offsets < len(self.data))]
        opens[edges] = kept[1:-1][edges]
        closes[edges - 1] = kept[1:-1][edges - 1]
        return np.flatnonzero(opens), np.flatnonzero(closes) + 1

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        found = mixed((self._sums[ends] - self._sums[starts]) * self._down[starts])
        for at in np.flatnonzero(ends - starts > LONG_WORD):
            word = self._letters[self.data[starts[at]:ends[at]]]
            found[at] = int.from_bytes(blake2b(word, digest_size=8).digest(), "little")
        return found

    def bounds(self, starts: np.ndarray) -> np.ndarray:
        """For each text, the index of its first piece; then the number of pieces."""
        return np.searchsorted(starts, self.offsets)


def text_slices(column: pa.Array, letters: np.ndarray = EXACT) -> Iterator[Texts]:
    """The texts of an Arrow column in order, a few megabytes at a time; nulls are empty."""
    binary = pc.fill_null(column.cast(pa.large_string()).cast(pa.large_binary()), b"")
    offsets = np.frombuffer(binary.buffers()[1], np.int64)[binary.offset:binary.offset + len(binary) + 1]
    data = np.frombuffer(binary.buffers()[2] or b"", np.uint8)
    at = 0
    while at < len(binary):
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + SLICE_BYTES, "right")) - 1)
        end = min(end, len(binary))
        yield Texts(data[offsets[at]:offsets[end]], offsets[at:end + 1] - offsets[at], letters)
        at = end


def per_text(values: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """The sum of each text's own values, whatever texts stand beside it; ``firsts`` has where each begins and the end."""
    values = values.astype(np.float64 if values.dtype.kind == "f" else np.int64)
    sums = np.zeros(len(firsts) - 1, values.dtype)
    filled = firsts[1:] > firsts[:-1]
    if filled.any():
        sums[filled] = np.add.reduceat(values, firsts[:-1][filled])
    return sums


def windows(hashes: np.ndarray, bounds: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``words`` words within a text, and the index of each text's first.

    Texts with fewer words have no run.
    """
    count = max(0, len(hashes) - words + 1)
    joined = np.zeros(count, np.uint64)
    for k in range(words):
        joined = joined * np.uint64(BASE) + hashes[k:k + count]
    inside = np.ones(count, bool)
    # Runs that start in the last words of a text reach into the next.
    for end in bounds[1:-1]:
        inside[max(0, end - words + 1):end] = False
    firsts = np.concatenate(([0], np.cumsum(inside)))[np.minimum(bounds, count)]
    return mixed(joined[inside]), firsts
