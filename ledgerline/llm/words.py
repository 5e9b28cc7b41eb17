"""Words of many texts at once, as 64-bit hashes computed on Arrow buffers.

A word is a maximal run of bytes other than space and U+0009 to U+000D.
Hashes depend only on the bytes of a word, so equal words agree in every task.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled at once; a longer single text is handled alone.
SLICE_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15
#: Keeps the first 0 to 8 bytes of a little-endian 64-bit value.
_FIRST = np.array([(1 << 8 * i) - 1 for i in range(9)], np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


@lru_cache(maxsize=1)
def _powers(size: int, base: int) -> tuple[np.ndarray, np.ndarray]:
    inverse = pow(base, -1, 1 << 64)
    out = []
    for b in (base, inverse):
        p = np.full(size, b, np.uint64)
        p[0] = 1
        out.append(np.multiply.accumulate(p))
    return out[0], out[1]


def powers(n: int, base: int = _BASE) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base and of its inverse modulo 2**64, at least n of each."""
    return _powers(1 << max(16, (n + 1).bit_length()), base)


class Words(NamedTuple):
    """The words of n texts in order: hash, text index, byte range; first[i] is text i's first word."""

    hash: np.ndarray
    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray
    data: np.ndarray


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts, and where each begins and ends; null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1] \
        if len(texts) else np.zeros(1, np.int64)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def hash_ranges(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """One hash for each byte range, eight bytes at a time; equal contents agree."""
    padded = np.zeros(len(data) + 8, np.uint8)
    padded[: len(data)] = data
    eight = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    left = end - start
    hashes = left.astype(np.uint64)
    rest, at, own = np.arange(len(start)), start, hashes
    while len(rest):
        own = (own ^ (eight[at] & _FIRST[np.minimum(left, 8)])) * np.uint64(_BASE)
        own ^= own >> np.uint64(29)
        hashes[rest] = own
        more = left > 8
        rest, at, left, own = rest[more], at[more] + 8, left[more] - 8, own[more]
    return mix(hashes)


def split_words(texts: pa.Array, lower: bool = False) -> Words:
    """Find and hash every word; ``lower`` folds A to Z only."""
    data, offsets = text_bytes(texts)
    n = len(data)
    ink = (data != 32) & (data - np.uint8(9) > 4)
    head, tail = np.ones(n + 1, bool), np.ones(n + 1, bool)
    head[1:n], tail[1:n] = ~ink[:-1], ~ink[1:]
    head[offsets[:-1]] = True
    tail[offsets[1:]] = True
    start = np.flatnonzero(ink & head[:n])
    end = np.flatnonzero(ink & tail[1:]) + 1
    folded = data + (data - np.uint8(65) < 26).view(np.uint8) * np.uint8(32) if lower else data
    hashes = hash_ranges(folded, start, end)
    first = np.searchsorted(start, offsets)
    first[-1] = len(start)
    return Words(hashes, np.repeat(np.arange(len(offsets) - 1), np.diff(first)), start, end, first, data)


def runs(words: Words, k: int, base: int = 0xD6E8FEB86659FD93) -> tuple[np.ndarray, np.ndarray]:
    """Hash of the k words from each word on, and which of them lie within one text."""
    n = len(words.hash)
    if n < k:
        return np.zeros(0, np.uint64), np.zeros(0, bool)
    up, down = powers(n, base)
    total = np.zeros(n + 1, np.uint64)
    np.cumsum(words.hash * up[:n], out=total[1:])
    m = n - k + 1
    return mix((total[k:] - total[:-k]) * down[:m]), words.text[:m] == words.text[k - 1 :]


def shingle_sets(words: Words, k: int) -> Iterator[np.ndarray]:
    """Per text the sorted distinct hashes of its k-word shingles; a shorter text is one shingle."""
    hashes, _ = runs(words, k)
    for a, b in zip(words.first[:-1].tolist(), words.first[1:].tolist()):
        if b - a >= k:
            own = np.sort(hashes[a : b - k + 1])
            new = np.ones(len(own), bool)
            np.not_equal(own[1:], own[:-1], out=new[1:])
            yield own[new]
        elif b > a:
            whole = np.uint64(b - a)
            for h in words.hash[a:b]:
                whole = mix(np.array([whole ^ h]))[0]
            yield np.array([whole], np.uint64)
        else:
            yield np.zeros(0, np.uint64)


def slices(table: pa.Table | pa.RecordBatch, column: str, most: int = SLICE_BYTES) -> Iterator[pa.Table | pa.RecordBatch]:
    """Cut a table into runs of rows whose texts hold about ``most`` bytes (one row at least)."""
    sizes = pc.fill_null(pc.binary_length(table.column(column)), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes.astype(np.int64))
    at = 0
    while at < len(ends):
        done = ends[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(ends, done + most, "right")))
        yield table.slice(at, to - at)
        at = to
