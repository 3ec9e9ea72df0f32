"""Words of text columns as numpy arrays, for functions that run inside Spark tasks.

Both word definitions used by the operators are classes of UTF-8 bytes, so a whole Arrow column is split and hashed
with array operations instead of a loop over words.  A word's 64-bit hash depends on its bytes alone: equal words have
equal hashes in every task of every run.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Bytes of text handled at once; numpy's working arrays take about 30 times as much memory.
SLICE_BYTES = 2_000_000

_BASE = 0x9E3779B97F4A7C15
_BYTES = np.arange(256)

# Words that end only at ASCII white space.
SPACED = ~np.isin(_BYTES, [9, 10, 11, 12, 13, 32])
# Words of letters and digits; every character outside ASCII counts as a letter.
ALPHANUMERIC = (_BYTES >= 0x80) | ((_BYTES >= 0x30) & (_BYTES <= 0x39)) | ((_BYTES | 32) >= 0x61) & ((_BYTES | 32) <= 0x7A)
# Lower case for A-Z, every other byte unchanged.
LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint8)
KEEP = _BYTES.astype(np.uint8)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that any of their bits can serve as a hash."""
    out = values ^ (values >> np.uint64(31))
    out = out * np.uint64(0x7FB5D329728EA185)
    out ^= out >> np.uint64(27)
    out *= np.uint64(0x81DADEF4BC2DD44D)
    return out ^ (out >> np.uint64(33))


def _powers(base: int, count: int) -> np.ndarray:
    factors = np.full(count, base, dtype=np.uint64)
    factors[:1] = 1
    return np.cumprod(factors, dtype=np.uint64)


_UP = _powers(_BASE, 65_536)
_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


@dataclass
class Words:
    """Words of several texts in reading order: hash, first and past-last byte in ``data``, and index of the text."""

    data: np.ndarray
    bounds: np.ndarray
    hash: np.ndarray
    start: np.ndarray
    end: np.ndarray
    text: np.ndarray

    @property
    def per_text(self) -> np.ndarray:
        return np.bincount(self.text, minlength=len(self.bounds) - 1)

    def grams(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Hash of ``size`` consecutive words from each position on, and whether they lie in one text."""
        count = max(0, len(self.hash) - size + 1)
        total = np.zeros(count, dtype=np.uint64)
        for k in range(size):
            total = total * np.uint64(_BASE) + self.hash[k : k + count]
        return mix(total), self.text[:count] == self.text[size - 1 : size - 1 + count]


def _hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray, fold: np.ndarray) -> np.ndarray:
    """Polynomial hash of each word, one letter position at a time; the few long words go one by one."""
    out = np.zeros(len(start), dtype=np.uint64)
    values = _BYTE_VALUES[fold]
    length = end - start
    rest = np.arange(len(start))
    for k in range(int(min(length.max(initial=0), 24))):
        rest = rest[length[rest] > k]
        out[rest] = out[rest] * np.uint64(_BASE) + values[data[start[rest] + k]]
    for i in rest[length[rest] > 24]:
        part = out[i]
        for at in range(start[i] + 24, end[i], len(_UP)):
            piece = values[data[at : min(at + len(_UP), end[i])]]
            part = mix(part + np.sum(piece * _UP[: len(piece)], dtype=np.uint64) + np.uint64(len(piece)))
        out[i] = part
    return mix(out)


def split(data: np.ndarray, bounds: np.ndarray, letters: np.ndarray, fold: np.ndarray) -> Words:
    """Words of the texts ``data[bounds[i]:bounds[i + 1]]``; a word never runs on into the next text."""
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = letters[data]
    first = inside[1:-1] & ~inside[:-2]
    last = inside[1:-1] & ~inside[2:]
    edges = bounds[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    first[edges] = inside[edges + 1]
    last[edges - 1] = inside[edges]
    start, end = np.flatnonzero(first), np.flatnonzero(last) + 1
    with np.errstate(over="ignore"):
        hashed = _hashes(data, start, end, fold)
    return Words(data, bounds, hashed, start, end, np.searchsorted(bounds, start, side="right") - 1)


def text_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a string column into runs of rows of at most ``limit`` bytes (or one row): (from, to, bytes, bounds).

    A null text has no bytes.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    bounds = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)
    row = 0
    while row < len(texts):
        to = max(row + 1, int(np.searchsorted(bounds, bounds[row] + limit, side="right")) - 1)
        to = min(to, len(texts))
        yield row, to, data[bounds[row] : bounds[to]], bounds[row : to + 1] - bounds[row]
        row = to


def joined(words: Words, fold: np.ndarray = KEEP) -> tuple[np.ndarray, np.ndarray]:
    """All words, each followed by one space, as bytes; and where each word starts there (one more entry for the end)."""
    length = words.end - words.start + 1
    at = np.concatenate([[0], np.cumsum(length)])
    source = np.arange(at[-1]) + np.repeat(words.start - at[:-1], length)
    out = fold[words.data[np.minimum(source, max(0, len(words.data) - 1))]] if len(words.data) else np.zeros(0, np.uint8)
    out[at[1:] - 1] = 32
    return out, at


def equal_groups(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions whose hash occurs twice or more, in order of their hash, and the number of their group."""
    order = np.argsort(hashes)
    ranked = hashes[order]
    new = np.ones(len(ranked) + 1, dtype=bool)
    new[1:-1] = ranked[1:] != ranked[:-1]
    twice = ~(new[:-1] & new[1:])
    return order[twice], np.cumsum(new[:-1])[twice]


def covered(start: np.ndarray, stop: np.ndarray, total: int) -> np.ndarray:
    """Which of ``total`` positions lie in one of the spans."""
    change = np.bincount(start, minlength=total + 1) - np.bincount(stop, minlength=total + 1)
    return np.cumsum(change)[:total] > 0
