"""Hashes of many pieces of text at once, taken from Arrow buffers."""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from claimlake.llm.common import release_memory

# Bytes hashed together; the arrays for them take about 40 times as much.
CHUNK_BYTES = 1 << 19
_BASE = 0x9E3779B97F4A7C55
_INVERSE = pow(_BASE, -1, 1 << 64)
# One random 64-bit value for each byte.
_BYTE_VALUES = np.random.Generator(np.random.PCG64(20240607)).integers(
    1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finaliser of SplitMix64)."""
    x = values.astype(np.uint64, copy=True)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x ^= x >> np.uint64(shift)
        x *= np.uint64(factor)
    return x ^ (x >> np.uint64(31))


@functools.lru_cache(maxsize=2)
def _powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    base = np.full(length, _BASE, np.uint64)
    inverse = np.full(length, _INVERSE, np.uint64)
    base[0] = inverse[0] = 1
    return np.cumprod(base, dtype=np.uint64), np.cumprod(inverse, dtype=np.uint64)


class RangeHasher:
    """Polynomial hashes (modulo 2^64) of any byte ranges of one buffer."""

    def __init__(self, data: np.ndarray):
        room = 1 << max(16, int(len(data)).bit_length())
        power, self._inverse = _powers(room)
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[data] * power[:len(data)], out=self._sums[1:])

    def __call__(self, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mixed((self._sums[end] - self._sums[begin]) * self._inverse[begin])


def byte_chunks(texts: pa.Array, size: int = CHUNK_BYTES
                ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Split a column into runs of whole texts of about ``size`` bytes:
    (index of the first text, bytes, offsets of the texts in them)."""
    column = pc.fill_null(texts.cast(pa.large_binary()), b"")
    if not len(column):
        return
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:][:len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1)
        last = min(last, len(column))
        yield first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last
    release_memory()


def shingles(data: np.ndarray, offsets: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """(text, hash) of every run of ``words`` words.  Words are separated by
    single spaces.  A text with fewer words has one shingle, all of them."""
    if not len(data):
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    opens = np.zeros(len(data), bool)
    opens[1:] = data[:-1] == 32
    opens[offsets[:-1][np.diff(offsets) > 0]] = True
    begin = np.flatnonzero(opens)
    text = np.searchsorted(offsets, begin, "right") - 1
    same = np.append(text[1:] == text[:-1], False)
    end = np.where(same, np.append(begin[1:], 0) - 1, offsets[text + 1])
    last = np.arange(len(begin)) + words - 1
    final = np.searchsorted(text, text, "right") - 1
    head = np.append(True, ~same[:-1])
    used = (last <= final) | head
    return text[used], RangeHasher(data)(begin[used], end[np.minimum(last, final)[used]])


def counted(text: np.ndarray, value: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct (text, value) pairs and how often each occurs."""
    order = np.lexsort((value, text))
    text, value = text[order], value[order]
    new = np.append(True, (text[1:] != text[:-1]) | (value[1:] != value[:-1]))[:len(text)]
    at = np.flatnonzero(new)
    return text[at], value[at], np.diff(np.append(at, len(text)))
