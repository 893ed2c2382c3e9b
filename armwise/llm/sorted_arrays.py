"""Counts of 64-bit keys, summed by Spark into sorted arrays that workers memory-map.

Tasks pre-aggregate their keys and hand them on as blocks; Spark shuffles the
blocks by key range, and one task per range adds them up and writes a sorted
key array and a value array to the shared folder.  A key occurs once per block,
so a frequent key weighs no more than a rare one.  Files appear under their
final name only when complete, so a repeated task does no harm.
"""

from __future__ import annotations

import io
import os
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from urllib.parse import urlsplit

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame

BLOCK_SCHEMA = "segment int, keys binary, amounts binary"
_SPREAD = 0x9E3779B97F4A7C15
_GATHER = pow(_SPREAD, -1, 1 << 64)
BUFFERED_KEYS = 3_000_000


def add_up(keys: np.ndarray, amounts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, each with the sum of its rows of `amounts`."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
    return keys[first], np.add.reduceat(amounts[order], first, axis=0) if len(keys) else amounts


def _segments_of(spread: np.ndarray, segments: int) -> np.ndarray:
    return ((spread >> np.uint64(40)) * np.uint64(segments)) >> np.uint64(24)


def blocks(parts: Iterable[tuple[np.ndarray, np.ndarray]], segments: int) -> Iterator[pa.RecordBatch]:
    """Add up (keys, amounts) within the task and cut the result by key range; holds a few million keys at most."""
    held: list[tuple[np.ndarray, np.ndarray]] = []

    def merged() -> tuple[np.ndarray, np.ndarray]:
        return add_up(np.concatenate([k for k, _ in held]), np.concatenate([a for _, a in held]))

    def cut(keys: np.ndarray, amounts: np.ndarray) -> pa.RecordBatch:
        ends = np.searchsorted(_segments_of(keys, segments), np.arange(segments + 1))
        rows = [(s, keys[a:b].tobytes(), amounts[a:b].tobytes())
                for s, (a, b) in enumerate(zip(ends[:-1], ends[1:], strict=True)) if b > a]
        return pa.RecordBatch.from_arrays(
            [pa.array([r[0] for r in rows], pa.int32()), pa.array([r[1] for r in rows], pa.binary()),
             pa.array([r[2] for r in rows], pa.binary())], ["segment", "keys", "amounts"])

    size = 0
    for keys, amounts in parts:
        if not len(keys):
            continue
        held.append(add_up(keys * np.uint64(_SPREAD), amounts.astype(np.int64)))
        size += len(held[-1][0])
        if size > BUFFERED_KEYS:
            held = [merged()]
            size = len(held[0][0])
            if size > BUFFERED_KEYS // 2:
                yield cut(*held[0])
                held, size = [], 0
    if held:
        yield cut(*merged())


def _local(path: str) -> str | None:
    parts = urlsplit(path)
    return parts.path if parts.scheme in ("", "file") else None


def _store(path: str, values: np.ndarray) -> None:
    data = io.BytesIO()
    np.save(data, values)
    part = f"{path}.{uuid.uuid4().hex}"
    if _local(path):
        os.makedirs(os.path.dirname(_local(path)), exist_ok=True)
        with open(_local(part), "wb") as out:
            out.write(data.getbuffer())
        os.replace(_local(part), _local(path))
    else:
        files, at = fs.FileSystem.from_uri(part)
        files.create_dir(os.path.dirname(at), recursive=True)
        with files.open_output_stream(at) as out:
            out.write(data.getbuffer())
        files.move(at, fs.FileSystem.from_uri(path)[1])


@lru_cache(4096)
def _mapped(path: str) -> np.ndarray:
    """Memory-mapped where the shared folder is mounted; read once per worker from any other store."""
    if _local(path):
        return np.load(_local(path), mmap_mode="r")
    files, at = fs.FileSystem.from_uri(path)
    with files.open_input_file(at) as data:
        return np.load(io.BytesIO(data.read()))


@dataclass(frozen=True)
class SortedTable:
    """Where the arrays lie, and totals: keys, sum of the first amount, and keys whose first amount is 1, 2, 3 and 4."""

    path: str
    segments: int
    present: frozenset[int]
    size: int
    total: int
    ones: tuple[int, int, int, int]
    width: int

    def segment(self, number: int) -> tuple[np.ndarray, np.ndarray]:
        """Keys and amounts of one segment as they were counted."""
        keys, amounts = self._arrays(number)
        return keys * np.uint64(_GATHER), amounts

    def _arrays(self, number: int) -> tuple[np.ndarray, np.ndarray]:
        return _mapped(f"{self.path}/{number}.keys.npy"), _mapped(f"{self.path}/{number}.amounts.npy")

    def find(self, keys: np.ndarray) -> np.ndarray:
        """One row of amounts per key; zeros for keys that were never counted."""
        wanted, back = np.unique(keys * np.uint64(_SPREAD), return_inverse=True)
        out = np.zeros((len(wanted), self.width))
        ends = np.searchsorted(_segments_of(wanted, self.segments), np.arange(self.segments + 1))
        for s, (a, b) in enumerate(zip(ends[:-1], ends[1:], strict=True)):
            if b > a and s in self.present:
                have, amounts = self._arrays(s)
                at = np.minimum(np.searchsorted(have, wanted[a:b]), len(have) - 1)
                hit = np.flatnonzero(have[at] == wanted[a:b])
                out[a + hit] = amounts[at[hit]]
        return out[back]


def sum_blocks(parts: DataFrame, path: str, segments: int, width: int = 1, kind: str = "float32") -> SortedTable:
    """Sum the blocks of each key range and write them as sorted arrays of `kind` under `path`."""

    def merge(group: pd.DataFrame) -> pd.DataFrame:
        keys, amounts = add_up(np.concatenate([np.frombuffer(x, np.uint64) for x in group["keys"]]),
                               np.concatenate([np.frombuffer(x, np.int64).reshape(-1, width) for x in group["amounts"]]))
        number = int(group["segment"].iloc[0])
        _store(f"{path}/{number}.keys.npy", keys)
        _store(f"{path}/{number}.amounts.npy", amounts.astype(kind))
        first = amounts[:, 0]
        return pd.DataFrame([[number, len(keys), int(first.sum()), *(int((first == i).sum()) for i in range(1, 5))]],
                            columns=["segment", "size", "total", "n1", "n2", "n3", "n4"])

    done = parts.groupBy("segment").applyInPandas(
        merge, "segment int, size long, total long, n1 long, n2 long, n3 long, n4 long").collect()
    add = lambda name: sum(r[name] for r in done)
    return SortedTable(path, segments, frozenset(r["segment"] for r in done), add("size"), add("total"),
                       (add("n1"), add("n2"), add("n3"), add("n4")), width)
