"""Vectorised helpers over the UTF-8 bytes of Arrow text columns.

Texts are handled in chunks of about a megabyte, so the arrays derived from them
stay small however many rows an Arrow batch has.  A text is never cut: one that
is longer than a chunk makes a chunk of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 20
U64 = np.uint64
_BASE = U64(0x9E3779B97F4A7C15)
_BASE_INVERSE = U64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_STEP = U64(0xC2B2AE3D27D4EB4F)
_BYTE_VALUES = np.random.default_rng(20_240_101).integers(1, 1 << 63, 256, dtype=np.uint64)
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
#: All ASCII characters but letters and digits.
NOT_ALNUM = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
_MARK = np.zeros(256, bool)
_MARK[[b for b in range(33, 127) if not chr(b).isalnum()]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


@dataclass
class Chunk:
    """Rows ``first`` to ``first + rows`` of a batch; text i is ``data[offsets[i]:offsets[i + 1]]``."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    @property
    def rows(self) -> int:
        return len(self.offsets) - 1


@dataclass
class Words:
    """Runs of bytes other than blanks, in order: their bounds, row and 64-bit hash."""

    start: np.ndarray
    end: np.ndarray
    row: np.ndarray
    hash: np.ndarray
    first: np.ndarray  # first[i] is the number of words before row i; one entry more than rows
    _sums: np.ndarray
    _inverse: np.ndarray

    def span_hash(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hash of the bytes from ``start`` to ``end``, the same wherever they stand."""
        return span_hash((self._sums, self._inverse), start, end)

    def without_marks(self, chunk: Chunk) -> tuple[np.ndarray, np.ndarray]:
        """Start and end of each word without ASCII punctuation around it; a word of marks alone keeps its last byte."""
        start, end = self.start.copy(), self.end.copy()
        for _ in range(3):
            end -= _MARK[chunk.data[end - 1]] & (end - start > 1)
            start += _MARK[chunk.data[start]] & (end - start > 1)
        return start, end


def chunks(texts: pa.Array | pa.ChunkedArray, limit: int = CHUNK_BYTES) -> Iterator[Chunk]:
    """Split a text or binary column into chunks; null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if not len(texts):
        return
    texts = texts.cast(pa.large_binary())
    if texts.null_count:
        texts = texts.fill_null(b"")
    _, bounds, values = texts.buffers()
    offsets = np.frombuffer(bounds, np.int64)[texts.offset: texts.offset + len(texts) + 1]
    data = np.frombuffer(values, np.uint8) if values is not None and values.size else np.zeros(0, np.uint8)
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + limit, "right")) - 1)
        yield Chunk(at, data[offsets[at]: offsets[to]], offsets[at: to + 1] - offsets[at])
        at = to


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one."""
    x = (x ^ (x >> U64(31))) * U64(0x7FB5D329728EA185)
    x = (x ^ (x >> U64(27))) * U64(0x81DADEF4BC2DD44D)
    return x ^ (x >> U64(33))


def prefix_sums(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What ``span_hash`` needs to hash any part of ``data``."""
    powers, inverse = _powers(max(CHUNK_BYTES, 1 << len(data).bit_length()))
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * powers[: len(data)], out=total[1:])
    return total, inverse[: len(data) + 1]


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, from 0 to ``size``."""
    both = np.full(size + 1, _BASE), np.full(size + 1, _BASE_INVERSE)
    for powers in both:
        powers[0] = 1
        np.cumprod(powers, out=powers)
    return both


def span_hash(sums: tuple[np.ndarray, np.ndarray], start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of the bytes from ``start`` to ``end``, the same wherever they stand."""
    total, inverse = sums
    return mix((total[end] - total[start]) * inverse[start])


def words(chunk: Chunk, lower: bool = True, between: np.ndarray = _SPACE) -> Words:
    """The words of each row: maximal runs without a byte of ``between``, by default blanks; A-Z as a-z if asked."""
    data, n = chunk.data, len(chunk.data)
    inside = np.zeros(n + 2, bool)
    inside[1:-1] = ~between[data]
    starts_row = np.zeros(n + 1, bool)
    starts_row[chunk.offsets] = True
    start = np.flatnonzero(inside[1:] & (~inside[:-1] | starts_row))
    end = np.flatnonzero(inside[:-1] & (~inside[1:] | starts_row))
    total, inverse = prefix_sums(_LOWER[data] if lower else data)
    first = np.searchsorted(start, chunk.offsets)
    row = np.repeat(np.arange(chunk.rows), np.diff(first))
    found = Words(start, end, row, start, first, total, inverse)
    found.hash = found.span_hash(start, end)
    return found


def shingles(found: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words and the bounds of each row's own.

    A row with fewer words has one shingle of all its words; a row without words has none.
    """
    counts = np.diff(found.first)
    have = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    bounds = np.concatenate([[0], np.cumsum(have)])
    at = np.repeat(found.first[:-1] - bounds[:-1], have) + np.arange(bounds[-1])
    width = np.repeat(np.minimum(counts, size), have)
    padded = np.concatenate([found.hash, np.zeros(size, np.uint64)])
    out = width.astype(np.uint64)
    for k in range(size):
        out = out * _STEP + np.where(k < width, padded[at + k], U64(0))
    return mix(out), bounds


def distinct_per_row(values: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct values of each row, with the new bounds."""
    row = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    order = np.lexsort((values, row))
    values, row = values[order], row[order]
    keep = np.ones(len(values), bool)
    keep[1:] = (values[1:] != values[:-1]) | (row[1:] != row[:-1])
    return values[keep], np.concatenate([[0], np.cumsum(np.bincount(row[keep], minlength=len(bounds) - 1))])


def per_row(reduce: np.ufunc, values: np.ndarray, bounds: np.ndarray, empty=0) -> np.ndarray:
    """Reduce each row's values; rows without any get ``empty``."""
    out = np.full(len(bounds) - 1, empty, values.dtype)
    full = np.flatnonzero(np.diff(bounds))
    if len(full):
        out[full] = reduce.reduceat(values, bounds[:-1][full])
    return out


def word_hashes(texts: list[str]) -> list[np.ndarray]:
    """Hashes of each text's words, lower-cased and without marks around them."""
    out = []
    for chunk in chunks(pa.array(texts, pa.string())):
        found = words(chunk)
        out += np.split(found.span_hash(*found.without_marks(chunk)), found.first[1:-1])
    return out
