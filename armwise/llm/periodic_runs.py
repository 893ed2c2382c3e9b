"""Finds stretches of words that repeat with a period, such as a phrase said over and over.

A run has a smallest period q, at least four of its periods, at least six words,
and no neighbouring word that keeps the period.  Periods up to SHORT are found by
comparing every word with the one q places on.  Longer ones are found scale by
scale: for periods above k/2 and up to k, each window of k/2 places marks its
least hash of k words.  Inside a run these minima repeat exactly at the period's
distance, so neighbouring minima with equal hashes tell where to look, and hashes
of doubling lengths tell how far the repetition reaches.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from armwise.llm.text_arrays import Spans, TextBlock, mix, text_blocks

LEAST_PERIODS, LEAST_WORDS = 4, 6
SHORT = 4
#: Doublings of word hashes that are kept to measure repetitions; longer ones are measured in steps of the last.
LEVELS = 12
_ODD = np.uint64(0x9FB21C651E98DF25)
_FULL = np.uint64(0xFFFFFFFFFFFFFFFF)


def _shifted(values: np.ndarray, by: int, fill: int | np.uint64) -> np.ndarray:
    """The value `by` places on (or back, if negative), and `fill` beyond the ends."""
    out = np.full(len(values), fill, values.dtype)
    if 0 <= by < len(values):
        out[:len(values) - by] = values[by:]
    elif -len(values) < by < 0:
        out[-by:] = values[:by]
    return out


def _doubled(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hashes of 2 * length words, from those of `length` words."""
    return mix(hashes * _ODD + _shifted(hashes, length, 0))


def _minima(hashes: np.ndarray, width: int) -> np.ndarray:
    """Marks places that hold the least value of some window of `width` places."""
    least = hashes
    step = 1
    while step < width:
        least = np.minimum(least, _shifted(least, step, _FULL))
        step *= 2
    most = least
    step = 1
    while step < width:
        most = np.maximum(most, _shifted(most, -step, 0))
        step *= 2
    return most == hashes


def _reach(levels: list[np.ndarray], here: np.ndarray, there: np.ndarray, back: bool) -> np.ndarray:
    """How many words from `here` on, or before it if `back`, equal those at `there`, which lies further on."""
    size, total = len(levels[0]), np.zeros(len(here), np.int64)
    active = np.arange(len(here))
    for level in range(len(levels) - 1, -1, -1):
        step = 1 << level
        while len(active):
            a, b = here[active] + total[active] * (-1 if back else 1), there[active] + total[active] * (-1 if back else 1)
            if back:
                a, b = a - step, b - step
            fits = (a >= 0) & (b + step <= size)
            fits[fits] = levels[level][a[fits]] == levels[level][b[fits]]
            total[active[fits]] += step
            if level < len(levels) - 1:
                break  # below the top level, one step at most fits
            active = active[fits]
        active = np.arange(len(here))
    return total


def find_runs(words: Spans) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All runs as (first word, length, period), words counted over the whole block, sorted by start and period."""
    bounds = np.searchsorted(words.row, np.arange(words.rows + 1))
    first, end = bounds[words.row], bounds[words.row + 1]
    found = []
    for period in range(1, SHORT + 1):
        same = np.zeros(len(words.row) + 2, np.int8)
        same[1:-1 - period] = ((words.hash[period:] == words.hash[:-period])
                               & (words.row[period:] == words.row[:-period]))[:max(len(words.row) - period, 0)]
        edge = np.diff(same)
        start, stop = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
        found.append((start, stop - start + period, np.full(len(start), period)))

    # From here on, only texts that are long enough for the scale take part; `at` tells where their words are.
    at, levels, scale = np.arange(len(words.row)), [words.hash], 1
    longest = end - first
    top = words.hash
    while True:
        top = _doubled(top, 1 << (scale - 1))
        length = 1 << scale
        keep = longest[at] >= LEAST_PERIODS * (length // 2 + 1)
        if length > SHORT and not keep.any():
            break
        if length > SHORT and keep.mean() < 0.7:
            at, top, levels = at[keep], top[keep], [x[keep] for x in levels]
        if scale <= LEVELS:
            levels.append(top)
        scale += 1
        if length <= SHORT:
            continue
        place = np.flatnonzero(_minima(top, length // 2) & (at + length <= end[at]))
        key = mix(top[place] + words.row[at[place]].astype(np.uint64) * _ODD)
        order = np.argsort(key, kind="stable")
        key, place = key[order], place[order]
        period = np.diff(place)
        seed = (key[1:] == key[:-1]) & (period > length // 2) & (period <= length)
        here, there, period = place[:-1][seed], place[1:][seed], period[seed]
        ahead = np.minimum(_reach(levels, here, there, False), end[at[here]] - at[there])
        behind = np.minimum(_reach(levels, here, there, True), at[here] - first[at[here]])
        found.append((at[here] - behind, behind + ahead + period, period))

    start, length, period = (np.concatenate(x) for x in zip(*found, strict=True))
    keep = length >= np.maximum(LEAST_PERIODS * period, LEAST_WORDS)
    start, length, period = start[keep], length[keep], period[keep]
    # A multiple of a run's period gives the same stretch, so the least period comes first.
    order = np.lexsort((period, length, start))
    start, length, period = start[order], length[order], period[order]
    new = np.ones(len(start), bool)
    new[1:] = (np.diff(start) != 0) | (np.diff(length) != 0)
    start, length, period = start[new], length[new], period[new]
    order = np.lexsort((period, start))
    return start[order], length[order], period[order]


def _collapsed(block: TextBlock, words: Spans, dropped: np.ndarray) -> pa.Array:
    """Each text's words that aren't dropped, joined by single spaces."""
    kept = np.flatnonzero(~dropped)
    row, start, end = words.row[kept], words.start[kept], words.end[kept]
    inside = np.zeros(len(block.data) + 1, np.int8)
    inside[start] += 1
    inside[end] -= 1
    inside = np.cumsum(inside, dtype=np.int8)[:-1].astype(bool)
    gap = end[:-1][row[1:] == row[:-1]]  # white space follows a word that isn't its text's last
    data = block.data.copy()
    data[gap] = 0x20
    inside[gap] = True
    ends = np.concatenate([[0], np.cumsum(inside)])[block.offsets]
    return pa.LargeStringArray.from_buffers(block.rows, pa.py_buffer(ends.astype(np.int64)),
                                            pa.py_buffer(data[inside])).cast(pa.string())


def _runs_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for low, block in text_blocks(batch.column(1)):
            words = block.words(fold_case=False)
            start, length, period = find_runs(words)
            change = np.zeros(len(words.row) + 1, np.int64)
            np.add.at(change, start + period, 1)
            np.add.at(change, start + length, -1)
            row = words.row[start]
            first = np.searchsorted(words.row, row)
            runs = pa.StructArray.from_arrays([pa.array(x.astype(np.int64)) for x in (start - first, length, period)],
                                              ["start", "length", "period"])
            ends = pa.array(np.searchsorted(row, np.arange(block.rows + 1)), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(low, block.rows), pa.ListArray.from_arrays(ends, runs),
                 _collapsed(block, words, np.cumsum(change)[:-1] > 0)], ["id", "runs", "collapsed"])


def repeated_stretches(docs: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: its id, its `runs` by start and period, and its text `collapsed`.

    A run is (start, length, period) in words, counted from 0.  The collapsed text holds each run's first period only,
    and one space between words.  Null texts count as empty: no runs, and an empty collapsed text.  Every row is
    answered by itself, whatever its id; a task holds one text at a time, or several short ones.
    """
    kind = docs.schema[id_column].dataType.simpleString()
    return docs.select(F.col(id_column).alias("id"), F.col(text).alias("text")).mapInArrow(
        _runs_of, f"id {kind}, runs array<struct<start:long,length:long,period:long>>, collapsed string",
    ).withColumnRenamed("id", id_column)


def strongest_run(runs: Column) -> Column:
    """The run with most periods for its length, compared exactly; ties go to the first and to the least period."""
    def better(best: Column, run: Column) -> Column:
        return F.when(best.isNull() | (run["length"] * best["period"] > best["length"] * run["period"]), run
                      ).otherwise(best)
    return F.reduce(runs, F.lit(None).cast("struct<start:long,length:long,period:long>"), better)


def run_report(docs: DataFrame) -> DataFrame:
    """Per document: how many runs it has, its strongest one, and digests of all runs and of the collapsed text."""
    listed = F.array_join(F.transform("runs", lambda r: F.concat(
        F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    best = repeated_stretches(docs).withColumn("best", strongest_run(F.col("runs")))
    return best.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
