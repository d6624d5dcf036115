"""Counts that describe how a text is written, without knowing its words."""

from __future__ import annotations

import numpy as np

from adtally.llm.text_bytes import Chunk, Words, distinct_per_row

UPPER, LETTER, DIGIT, STOP, SYMBOL, LINE = range(6)
_KIND = np.full(256, 6, np.uint8)
for _b in range(33, 127):
    _c = chr(_b)
    _KIND[_b] = UPPER if _c.isupper() else LETTER if _c.islower() else DIGIT if _c.isdigit() else STOP if _c in ".,;:'\"-?" else SYMBOL
_KIND[128:] = LETTER
_KIND[10] = LINE

STATISTICS = ["log_words", "log_bytes", "distinct_words", "repeated_next", "word_length", "capitals", "digits", "stops", "symbols", "lines", "mixed_words"]


def statistics(chunk: Chunk, found: Words) -> np.ndarray:
    """One row of ``STATISTICS`` per text; shares of an empty text are 0."""
    n = chunk.rows
    row = np.repeat(np.arange(n), np.diff(chunk.offsets))
    kinds = np.bincount(row * 7 + _KIND[chunk.data], minlength=7 * n).reshape(n, 7)
    size, count = np.diff(chunk.offsets), np.diff(found.first)
    _, distinct = distinct_per_row(found.hash, found.first)
    again = np.zeros(len(found.hash), bool)
    again[1:] = (found.hash[1:] == found.hash[:-1]) & (found.row[1:] == found.row[:-1])
    inside = [np.concatenate([[0], np.cumsum(np.isin(_KIND[chunk.data], k))]) for k in ([UPPER, LETTER], [DIGIT, SYMBOL])]
    start, end = found.without_marks(chunk)
    mixed = (inside[0][end] > inside[0][start]) & (inside[1][end] > inside[1][start])
    per = lambda values: np.bincount(found.row, values, minlength=n) / np.maximum(count, 1)
    share = lambda k: kinds[:, k] / np.maximum(size, 1)
    return np.column_stack([
        np.log1p(count), np.log1p(size), np.diff(distinct) / np.maximum(count, 1), per(again), per(found.end - found.start),
        share(UPPER), share(DIGIT), share(STOP), share(SYMBOL), kinds[:, LINE] / np.maximum(count, 1), per(mixed),
    ]).astype(np.float64)
