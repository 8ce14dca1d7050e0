"""Texts of an Arrow batch as flat NumPy arrays: cutting into words and gathering results.

A batch of texts is one byte buffer with row offsets. Words are found with array
operations over that buffer and numbered by Arrow, so per-word Python runs only once for
each distinct word of a batch.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute

SLICE_BYTES = 8 << 20

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def byte_set(*ranges: tuple[int, int]) -> np.ndarray:
    """A table over the 256 bytes that is True inside the given inclusive ranges."""
    table = np.zeros(256, dtype=bool)
    for first, last in ranges:
        table[first:last + 1] = True
    return table


def slices(texts: pa.Array, most: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Consecutive parts of ``texts`` with at most ``most`` bytes, or one longer text each."""
    ends = np.cumsum(pa.compute.fill_null(pa.compute.binary_length(texts), 0).to_numpy(
        zero_copy_only=False).astype(np.int64))
    first, done = 0, 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(ends, done + most, side="right")))
        yield texts.slice(first, last - first)
        first, done = last, int(ends[last - 1])


def flat_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and where each text starts, with the end added."""
    rows = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = rows.buffers()
    where = np.frombuffer(offsets, np.int64, len(rows) + 1, rows.offset * 8)
    if data is None or where[-1] == where[0]:
        return np.zeros(0, np.uint8), np.zeros(len(rows) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[where[0]:where[-1]], where - where[0]


@dataclass
class Words:
    """Words in text order: ``codes`` number the rows of ``distinct``; text i has the words
    ``rows[i]:rows[i + 1]``."""

    codes: np.ndarray
    distinct: pa.Array
    rows: np.ndarray


def number(data: np.ndarray, starts: np.ndarray, rows: np.ndarray) -> Words:
    """Number the pieces of ``data`` that begin at ``starts`` and reach to the next start."""
    offsets = np.append(starts, len(data)).astype(np.int64)
    pieces = pa.Array.from_buffers(pa.large_binary(), len(starts),
                                   [None, pa.py_buffer(offsets), pa.py_buffer(data)])
    coded = pieces.dictionary_encode()
    return Words(coded.indices.to_numpy(), coded.dictionary, rows)


_LETTERS = byte_set((65, 90), (97, 122))
_MARKS = byte_set((33, 47), (58, 64), (91, 96), (123, 126))


def marks_after_letters(data: np.ndarray) -> np.ndarray:
    """Which bytes but the first are ASCII punctuation right behind an ASCII letter."""
    return _MARKS[data[1:]] & _LETTERS[data[:-1]]


def word_mask(data: np.ndarray, where: np.ndarray, inside: np.ndarray):
    """Which bytes belong to words, and at which bytes words start; none spans two texts."""
    kept = inside[data]
    first = kept.copy()
    first[1:] &= ~kept[:-1]
    edges = where[:-1][where[:-1] < len(data)]
    first[edges] = kept[edges]
    return kept, np.flatnonzero(first)


def words(texts: pa.Array, inside: np.ndarray, lower: bool = False) -> Words:
    """Longest runs of the bytes in ``inside``, A-Z lower-cased on request."""
    data, where = flat_bytes(texts)
    kept, starts = word_mask(data, where, inside)
    before = np.cumsum(kept, dtype=np.int64)
    own = data[kept]
    return number(LOWER[own] if lower else own, before[starts] - 1,
                  np.searchsorted(starts, where))


def gather(pool: np.ndarray, begin: np.ndarray, length: np.ndarray) -> np.ndarray:
    """The runs ``pool[begin:begin + length]`` one after another."""
    ends = np.cumsum(length)
    return pool[np.arange(ends[-1] if len(ends) else 0) + np.repeat(begin - ends + length, length)]


class TokenCache:
    """Token ids by piece of text, remembered until cleared.

    ``encode`` gets new pieces and returns their ids as bytes of little-endian 32-bit
    numbers. At most ``most`` pieces are remembered. When half as many have been seen since
    the last clearing, those not seen since the one before are forgotten, so pieces that
    recur stay and the many that occur once make room.
    """

    def __init__(self, encode: Callable[[list[bytes]], list[bytes]], most: int = 800_000):
        self.encode, self.most = encode, most
        self.known: dict[bytes, bytes] = {}
        self.older: dict[bytes, bytes] = {}

    def clear(self) -> None:
        """Forget all pieces and give back free memory, before the worker goes on to other work."""
        self.known, self.older = {}, {}
        pa.default_memory_pool().release_unused()

    def ids(self, found: Words) -> tuple[np.ndarray, np.ndarray]:
        """All ids in text order, and where each text's ids start, with the end added."""
        distinct = found.distinct.to_pylist()
        own = list(map(self.known.get, distinct))
        missing = [i for i, ids in enumerate(own) if ids is None]
        for i in missing:
            own[i] = self.older.get(distinct[i])
        new = [i for i in missing if own[i] is None]
        for i, ids in zip(new, self.encode([distinct[i] for i in new]) if new else [], strict=True):
            own[i] = ids
        for i in missing:
            if len(self.known) >= self.most // 2:
                self.known, self.older = {}, self.known
            self.known[distinct[i]] = own[i]
        sizes = np.fromiter(map(len, own), np.int64, len(own)) // 4
        pool = np.frombuffer(b"".join(own), "<i4")
        length = sizes[found.codes]
        ids = gather(pool, (np.cumsum(sizes) - sizes)[found.codes], length)
        return ids, np.append(0, np.cumsum(length))[found.rows]


def int_lists(parts: list[tuple[np.ndarray, np.ndarray]]) -> pa.Array:
    """An array<int> column from (values, row starts) of consecutive slices."""
    lists = [pa.ListArray.from_arrays(pa.array(starts.astype(np.int32)), pa.array(values))
             for values, starts in parts]
    return pa.concat_arrays(lists) if lists else pa.array([], pa.list_(pa.int32()))


_BYTE_CODES = np.random.default_rng(2024).integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2)
_BYTE_CODES += np.uint64(1)
_BASE = 0x9E3779B97F4A7C15


def window_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash of every ``length`` bytes in a row, by the byte they start at.

    Hashes of runs of 1, 2, 4, ... bytes are built from the one before and put together.
    """
    n = len(data) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    run, size, out, done = _BYTE_CODES[data], 1, None, 0
    while True:
        if length & size:
            part = run[done:done + n]
            out = part.copy() if out is None else out * np.uint64(pow(_BASE, size, 1 << 64)) + part
            done += size
        if done == length:
            return out
        run = run[:-size] * np.uint64(pow(_BASE, size, 1 << 64)) + run[size:]
        size *= 2
