"""Word and word-window hashes of whole texts, computed on UTF-8 bytes in NumPy.

A word is a run of bytes other than space, tab, newline, vertical tab, form feed and carriage
return. Words are hashed straight from the Arrow buffer, so no Python string is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20  # text bytes worked on at once; a longer document makes a block of its own

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BYTE_VALUES = np.random.default_rng(20).integers(0, 1 << 63, 256, dtype=np.uint64) * 2 + 1
_LOWER = np.arange(256)
_LOWER[65:91] += 32
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_powers: dict[int, np.ndarray] = {}


def _power_table(base: np.uint64, size: int) -> np.ndarray:
    """base**0, base**1, ... modulo 2**64; kept while it is long enough and of the usual size."""
    table = _powers.get(int(base))
    if table is None or len(table) < size:
        factors = np.full(max(size, BLOCK_BYTES + 1), base, dtype=np.uint64)
        factors[0] = 1
        table = np.multiply.accumulate(factors)
        if size <= 4 * BLOCK_BYTES:
            _powers[int(base)] = table
    return table


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values (the SplitMix64 finalizer)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


@dataclass
class Words:
    """Words of a block of documents.

    ``first[i]:first[i + 1]`` are document i's words; ``start`` and ``end`` are byte positions
    in ``data``, where document i takes ``offsets[i]:offsets[i + 1]``.
    """

    data: np.ndarray
    offsets: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray
    hashes: np.ndarray

    @property
    def document(self) -> np.ndarray:
        """The document of each word."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """(index of the first word, hash) of every run of ``size`` words inside one document."""
        n = len(self.hashes) - size + 1
        if n <= 0:
            return np.empty(0, dtype=np.int64), np.empty(0, dtype=np.uint64)
        total = np.zeros(n, dtype=np.uint64)
        for j in range(size):
            total = total * _BASE + self.hashes[j : j + n]
        document = self.document
        inside = np.flatnonzero(document[:n] == document[size - 1 :])
        return inside, mix(total[inside])


def split_words(texts: pa.Array, lower: bool = False) -> Words:
    """Words of each text; NULL has none. ``lower`` hashes A-Z as a-z."""
    texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    buffer = texts.buffers()[2]
    data = np.frombuffer(buffer, dtype=np.uint8)[offsets[0] : offsets[-1]] if buffer is not None else np.empty(0, np.uint8)
    offsets = offsets - offsets[0]
    size = len(data)
    gap = np.ones(size + 1, dtype=bool)  # gap[i]: byte i - 1 can't belong to the word of byte i
    gap[1:] = _SPACE[data]
    letter = ~gap[1:]
    gap[offsets] = True
    start = np.flatnonzero(letter & gap[:-1])
    following = np.ones(size, dtype=bool)
    following[:-1] = ~letter[1:]
    inner = offsets[(offsets > 0)] - 1
    following[inner] = True
    end = np.flatnonzero(letter & following) + 1
    values = _BYTE_VALUES[_LOWER] if lower else _BYTE_VALUES
    sums = np.zeros(size + 1, dtype=np.uint64)
    np.cumsum(values[data] * _power_table(_BASE, size + 1)[:size], out=sums[1:])
    hashes = mix((sums[end] - sums[start]) * _power_table(_BASE_INVERSE, size + 1)[start])
    return Words(data, offsets, start, end, np.searchsorted(start, offsets), hashes)


def blocks(batches: Iterator[pa.RecordBatch], column: str = "text", size: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each has about ``size`` bytes of text, or one longer document."""
    for batch in batches:
        if not batch.num_rows:
            continue
        lengths = batch.column(column).fill_null("").cast(pa.large_binary())
        ends = np.frombuffer(lengths.buffers()[1], dtype=np.int64)[lengths.offset : lengths.offset + len(lengths) + 1]
        at = 0
        while at < batch.num_rows:
            upto = max(at + 1, int(np.searchsorted(ends, ends[at] + size, side="right")) - 1)
            yield batch.slice(at, upto - at)
            at = upto
