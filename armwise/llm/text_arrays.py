"""Words and lines of whole Arrow string columns as numpy arrays.

Tasks that count, hash or score words read a column's UTF-8 buffer once and
find all words of many texts together, without a Python object per word.
A word is a run of bytes other than the six ASCII white-space characters.
Null texts count as empty ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 << 20
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_NEWLINE = np.zeros(256, bool)
_NEWLINE[0x0A] = True
_SIGNS = np.zeros(256, bool)
_SIGNS[[*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]] = True
_BASE = 0x9E3779B97F4A7C15 | 3
_ODD = np.uint64(0xD6E8FEB86659FD93)


@dataclass
class Spans:
    """Runs of bytes in a block of texts: where they lie, whose they are, and a 64-bit hash of each."""

    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    rows: int

    def per_row(self, weights: np.ndarray | None = None) -> np.ndarray:
        return np.bincount(self.row, weights, self.rows)


@lru_cache(2)
def _byte_values(fold_case: bool) -> np.ndarray:
    values = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    if fold_case:
        values[65:91] = values[97:123]
    return values


@lru_cache(1)
def _powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    """The hash base's powers and their inverses modulo 2**64."""
    out = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        steps = np.full(length, base, np.uint64)
        steps[0] = 1
        out.append(np.multiply.accumulate(steps))
    return out[0], out[1]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    values = (values ^ (values >> np.uint64(32))) * _ODD
    values = (values ^ (values >> np.uint64(29))) * _ODD
    return values ^ (values >> np.uint64(32))


class TextBlock:
    """The bytes of some consecutive texts of a column."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        self.data, self.offsets, self.rows = data, offsets, len(offsets) - 1

    def hashes(self, start: np.ndarray, end: np.ndarray, fold_case: bool) -> np.ndarray:
        """A 64-bit hash of each run of bytes from `start` up to `end`; `fold_case` ignores the case of A-Z."""
        n = len(self.data)
        power, inverse = _powers(max(1 << 21, 1 << int(n + 1).bit_length()))
        total = np.zeros(n + 1, np.uint64)
        np.cumsum(_byte_values(fold_case)[self.data] * power[:n], out=total[1:])
        return mix((total[end] - total[start]) * inverse[start])

    def _spans(self, separators: np.ndarray, fold_case: bool) -> Spans:
        n = len(self.data)
        inside = np.zeros(n + 2, bool)
        inside[1:-1] = ~separators[self.data]
        first = np.zeros(n + 1, bool)
        first[self.offsets] = True
        start = np.flatnonzero(inside[1:] & (~inside[:-1] | first))
        end = np.flatnonzero(inside[:-1] & (~inside[1:] | first))
        row = np.searchsorted(self.offsets, start, side="right") - 1
        return Spans(row, start, end, self.hashes(start, end, fold_case), self.rows)

    def words(self, fold_case: bool = True) -> Spans:
        """All words, equal ones with equal hashes; `fold_case` ignores the case of A-Z."""
        return self._spans(_SPACE, fold_case)

    def terms(self) -> Spans:
        """All runs of letters, digits and non-ASCII characters, ignoring the case of A-Z."""
        return self._spans(_SIGNS, True)

    def lines(self) -> Spans:
        """The lines that hold at least one word."""
        lines = self._spans(_NEWLINE, False)
        seen = np.concatenate([[0], np.cumsum(~_SPACE[self.data])])
        keep = seen[lines.end] > seen[lines.start]
        return Spans(lines.row[keep], lines.start[keep], lines.end[keep], lines.hash[keep], self.rows)

    def count(self, wanted: np.ndarray) -> np.ndarray:
        """Per text, how many of its bytes are marked in the 256 flags of `wanted`."""
        total = np.concatenate([[0], np.cumsum(wanted[self.data])])
        return total[self.offsets[1:]] - total[self.offsets[:-1]]


def text_blocks(column: pa.Array, most: int = SLICE_BYTES) -> Iterator[tuple[int, TextBlock]]:
    """Cut a string column into blocks of about `most` bytes, never inside a text; gives each block's first row."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    if not len(column):
        return
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    low = 0
    while low < len(column):
        high = max(low + 1, int(np.searchsorted(offsets, offsets[low] + most, side="right")) - 1)
        yield low, TextBlock(data[offsets[low]:offsets[high]], offsets[low:high + 1] - offsets[low])
        low = high


def windows(spans: Spans, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of `length` consecutive spans within one text, and the index of each run's first span."""
    n = len(spans.hash) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    total = np.zeros(n, np.uint64)
    for i in range(length):
        total = total * np.uint64(_BASE) + spans.hash[i:i + n]
    first = np.flatnonzero(spans.row[:n] == spans.row[length - 1:])
    return mix(total[first]), first
