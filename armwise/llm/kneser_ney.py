"""Interpolated modified Kneser-Ney models counted by Spark.

An n-gram packs the codes of its symbols (word hashes or bytes) into one 64-bit
key, newest symbol in the lowest bits, so the context and the shorter n-gram of
the next level are bit operations on the key.  Every level is a sorted array of
keys and counts (see `sorted_arrays`); workers memory-map the arrays to score.

Symbol 0 marks the text's start (order - 1 times) and its end (once).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from armwise.llm.sorted_arrays import BLOCK_SCHEMA, SortedTable, blocks, sum_blocks
from armwise.llm.text_arrays import TextBlock, text_blocks
from armwise.session import scratch_path

Symbols = Callable[[TextBlock], tuple[np.ndarray, np.ndarray]]
CHUNK = 1_000_000
#: Keys that a task derives from another table, at least.
TASK_KEYS = 100_000


def word_symbols(block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    """32-bit codes of the words, never 0, and each word's text."""
    words = block.words()
    return np.maximum(words.hash >> np.uint64(32), 1), words.row


def byte_symbols(block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes as symbols; a NUL counts as byte 1."""
    row = np.repeat(np.arange(block.rows), np.diff(block.offsets))
    return np.maximum(block.data, 1).astype(np.uint64), row


def packed(symbols: np.ndarray, row: np.ndarray, rows: int, order: int, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The n-gram that ends at each symbol and at each text's end, with its text."""
    size = np.bincount(row, minlength=rows)
    line = np.zeros(len(symbols) + rows * order, np.uint64)
    line[np.arange(len(symbols)) + row * order + order - 1] = symbols
    keys = np.zeros(len(line) - order + 1, np.uint64)
    for i in range(order):
        keys = (keys << np.uint64(bits)) | line[i:i + len(keys)]
    owner = np.repeat(np.arange(rows), size + order)[order - 1:]
    whole = np.repeat(np.arange(rows), size + order)[:len(keys)] == owner
    return keys[whole], owner[whole]


@dataclass(frozen=True)
class KneserNey:
    """A fitted model: counts by level (1 to order), contexts by level (2 to order), discounts by level."""

    order: int
    bits: int
    counts: dict[int, SortedTable]
    contexts: dict[int, SortedTable]
    discounts: dict[int, tuple[float, float, float]]

    def log10(self, keys: np.ndarray) -> np.ndarray:
        """log10 probability of each n-gram's last symbol after the others.

        Probabilities sum to 1 over the counted symbols and one unknown symbol.
        """
        # Each level looks up its distinct n-grams only; `back` leads from the n-grams of the next level to them.
        grams, back = {}, {}
        wanted = keys
        for level in range(self.order, 0, -1):
            grams[level], back[level] = np.unique(wanted & np.uint64((1 << self.bits * level) - 1), return_inverse=True)
            wanted = grams[level]
        first = self.counts[1]
        ones, twos = first.ones[:2]
        total = max(first.total, 1)
        spare = float(np.dot(self.discounts[1], (ones, twos, first.size - ones - twos))) / total if first.size else 1.0
        chance = np.full(len(grams[1]), spare / (first.size + 1))
        for level in range(1, self.order + 1):
            count = self.counts[level].find(grams[level])[:, 0]
            kept = np.maximum(count - self._discount(level, count), 0)
            if level == 1:
                chance += kept / total
            else:
                chance = chance[back[level - 1]]
                seen = self.contexts[level].find(grams[level] >> np.uint64(self.bits))
                whole = seen[:, 0]
                freed = seen[:, 1:] @ np.array(self.discounts[level])
                known = whole > 0
                chance[known] = (kept[known] + freed[known] * chance[known]) / whole[known]
        return np.log10(chance)[back[self.order]]

    def _discount(self, level: int, count: np.ndarray) -> np.ndarray:
        return np.array([0.0, *self.discounts[level]])[np.minimum(count, 3).astype(int)]


def _discounts(ones: tuple[int, int, int, int]) -> tuple[float, float, float]:
    """The closed-form discounts for counts of 1, 2 and 3 or more; one half where a count of counts is 0."""
    n1, n2, n3, n4 = ones
    if not all(ones):
        return 0.5, 0.5, 0.5
    y = n1 / (n1 + 2 * n2)
    return tuple(float(min(max(k - (k + 1) * y * b / a, 0.05), k))
                 for k, a, b in ((1, n1, n2), (2, n2, n3), (3, n3, n4)))


def _derived(table: SortedTable, spark, columns: Callable, segments: int) -> DataFrame:
    """Blocks computed from the arrays of another table, in tasks of some segments each."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def parts():
            for batch in batches:
                for number in batch.column(0).to_pylist():
                    keys, amounts = table.segment(number)
                    for low in range(0, len(keys), CHUNK):
                        yield columns(keys[low:low + CHUNK], amounts[low:low + CHUNK, 0])
        yield from blocks(parts(), segments)

    # Every task hands on a block per segment, so small tables take few tasks.
    numbers = spark.range(0, table.segments, 1, min(table.segments, table.size // TASK_KEYS + 1))
    if table.size == 0:
        numbers = numbers.limit(0)
    else:
        numbers = numbers.where(numbers.id.isin(sorted(table.present))) if len(table.present) < table.segments else numbers
    return numbers.mapInArrow(run, BLOCK_SCHEMA)


def fit(texts: DataFrame, text: str, symbols: Symbols, order: int, bits: int) -> KneserNey:
    """Count the column `text` of all rows; null and empty texts count as texts without symbols.

    The arrays go to a new folder inside the session's checkpoint folder and
    stay there for later use.  As many segments as shuffle partitions: size
    that setting as for any shuffle of the same tables.
    """
    if order < 2 or order * bits > 64:
        raise ValueError("order must be at least 2, and an n-gram must fit 64 bits")
    spark = texts.sparkSession
    folder = scratch_path(spark, "ngram-model")
    segments = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def parts():
            for batch in batches:
                for _, block in text_blocks(batch.column(0)):
                    keys, _ = packed(*symbols(block), block.rows, order, bits)
                    yield keys, np.ones((len(keys), 1), np.int64)
        yield from blocks(parts(), segments)

    counts = {order: sum_blocks(texts.select(text).mapInArrow(count, BLOCK_SCHEMA), f"{folder}/{order}", segments)}
    contexts = {}
    for level in range(order, 1, -1):
        shift, mask = np.uint64(bits), np.uint64((1 << bits * (level - 1)) - 1)

        def context(keys, amount, shift=shift):
            return keys >> shift, np.column_stack([amount, amount == 1, amount == 2, amount > 2])

        def shorter(keys, amount, mask=mask):
            return keys & mask, np.ones((len(keys), 1), np.int64)

        contexts[level] = sum_blocks(_derived(counts[level], spark, context, segments),
                                     f"{folder}/{level}-contexts", segments, 4)
        counts[level - 1] = sum_blocks(_derived(counts[level], spark, shorter, segments),
                                       f"{folder}/{level - 1}", segments)
    return KneserNey(order, bits, counts, contexts, {k: _discounts(t.ones) for k, t in counts.items()})
