"""Quality classifier: logistic regression on hashed word n-grams, learned by follow-the-regularised-leader.

Weights are learned on a bounded sample of labelled documents and scored over
all documents as sparse dot products, without a shuffle of any text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from armwise.llm.lm_scoring import remainder
from armwise.llm.text_arrays import Spans, TextBlock, mix, text_blocks, windows

HASH_BITS = 20
#: Most labelled documents to learn from; they are the first by a hash of their id.
SAMPLE = 20_000
#: Passes over the sample.
EPOCHS = 5
#: Step size, its offset, and the absolute and squared penalties of the learner.
ALPHA, BETA, L1, L2 = 1.0, 0.1, 0.02, 0.1


def _kinds() -> np.ndarray:
    """A small number per byte: lower and upper letters, digits, and every other ASCII sign by itself."""
    kind = np.arange(256)
    for low, high, one in ((97, 123, 1), (65, 91, 2), (48, 58, 3), (128, 256, 1)):
        kind[low:high] = one
    return kind


_KIND = _kinds()


def _shapes(block: TextBlock, words: Spans) -> Spans:
    """Every word reduced to the kinds of its first two and last two bytes, as hashes."""
    last = words.end - 1
    code = np.zeros(len(last), np.uint64)
    for at in (words.start, np.minimum(words.start + 1, last), np.maximum(last - 1, words.start), last):
        code = code * np.uint64(256) + _KIND[block.data[at]].astype(np.uint64)
    return replace(words, hash=mix(code + np.uint64(1 << 40)))


def features(block: TextBlock) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sparse features of each text as (text, feature, value), sorted by text.

    Words and pairs of words, each whole and reduced to its shape, are hashed; every family's values have length 1.
    Feature 0 is the constant, so a text without words has one feature; feature 1 is the share of repeated pairs.
    """
    words = block.words()
    shift, rows = np.uint64(64 - HASH_BITS), np.arange(block.rows)
    found = [(rows, np.zeros(block.rows, np.int64), np.ones(block.rows))]
    for family in (words, _shapes(block, words)):
        pairs, first = windows(family, 2)
        for row, hashes in ((family.row, family.hash), (family.row[first], pairs)):
            key, times = np.unique((row << HASH_BITS) | (hashes >> shift).astype(np.int64), return_counts=True)
            row, value = key >> HASH_BITS, np.log1p(times)
            length = np.sqrt(np.bincount(row, value**2, block.rows))
            found.append((row, key & ((1 << HASH_BITS) - 1), value / length[row]))
            if family is words and hashes is pairs:
                repeated = np.bincount(row, times - 1, block.rows) / np.maximum(np.bincount(row, times, block.rows), 1)
                found.append((rows, np.ones(block.rows, np.int64), repeated))
    row, slot, value = (np.concatenate(x) for x in zip(*found, strict=True))
    order = np.argsort(row, kind="stable")
    return row[order], slot[order], value[order]


def _learn(examples: list[tuple[np.ndarray, np.ndarray, float]]) -> np.ndarray:
    """Per-coordinate FTRL-proximal weights after some passes over (features, values, label)."""
    z, n = np.zeros(1 << HASH_BITS), np.zeros(1 << HASH_BITS)

    def weights(at: np.ndarray | slice) -> np.ndarray:
        pull = np.maximum(np.abs(z[at]) - L1, 0)
        return -np.sign(z[at]) * pull / ((BETA + np.sqrt(n[at])) / ALPHA + L2)

    order = np.random.default_rng(11)
    for _ in range(EPOCHS):
        for i in order.permutation(len(examples)):
            slot, value, label = examples[i]
            w = weights(slot)
            slope = (1 / (1 + np.exp(-np.clip(w @ value, -35, 35))) - label) * value
            more = n[slot] + slope**2
            z[slot] += slope - (np.sqrt(more) - np.sqrt(n[slot])) / ALPHA * w
            n[slot] = more
    return weights(slice(None)).astype(np.float32)


def train(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text: str = "text",
          label: str = "quality", sample: int = SAMPLE) -> tuple[np.ndarray, np.ndarray]:
    """Weights as (features, values), the non-zero ones only.

    Learns from at most `sample` documents with a label of 0 or 1, in the order of a hash of their id; more labels
    than that change the weights little.  Other labels and null ids are left out.  Without labels all weights are 0,
    and every text scores one half.
    """
    known = labels.where(F.col(label).isin(0, 1)).select(id_column, F.col(label).cast("int").alias("label"))
    chosen = known.dropna().dropDuplicates([id_column]).orderBy(F.xxhash64(id_column), id_column).limit(sample)
    # The sample's ids are bounded, so no document without a label in it is moved.
    rows = docs.select(id_column, text).join(F.broadcast(chosen), id_column).select(
        "label", text, F.xxhash64(id_column, text).alias("place"))

    def examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, block in text_blocks(batch.column(1)):
                row, slot, value = features(block)
                ends = pa.array(np.searchsorted(row, np.arange(block.rows + 1)), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(low, block.rows), batch.column(2).slice(low, block.rows),
                     pa.ListArray.from_arrays(ends, pa.array(slot, pa.int32())),
                     pa.ListArray.from_arrays(ends, pa.array(value, pa.float32()))],
                    ["label", "place", "slots", "amounts"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = []
        for batch in batches:
            label, place = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            found += [(place[i], np.array(batch.column(2)[i].values), np.array(batch.column(3)[i].values), label[i])
                      for i in range(batch.num_rows)]
        weights = _learn([x[1:] for x in sorted(found, key=lambda x: x[0])])
        slot = np.flatnonzero(weights)
        yield pa.RecordBatch.from_arrays([pa.array(slot, pa.int32()), pa.array(weights[slot])], ["slot", "weight"])

    # One task learns from the sample's features, which all tasks have made.
    made = rows.mapInArrow(examples, "label int, place long, slots array<int>, amounts array<float>")
    found = made.repartition(1).mapInArrow(run, "slot int, weight float").toArrow()
    return found["slot"].to_numpy(), found["weight"].to_numpy()


def _scores(column: pa.Array, weights: tuple[np.ndarray, np.ndarray]) -> Iterator[tuple[int, np.ndarray]]:
    """Scores of a column's texts in blocks, with each block's first row."""
    table = np.zeros(1 << HASH_BITS, np.float32)
    table[weights[0]] = weights[1]
    for low, block in text_blocks(column):
        row, slot, value = features(block)
        total = np.bincount(row, table[slot] * value, block.rows)
        yield low, 1 / (1 + np.exp(-np.clip(total, -35, 35)))


def score(docs: DataFrame, weights: tuple[np.ndarray, np.ndarray], id_column: str = "doc_id",
          text: str = "text") -> DataFrame:
    """The chance that each text is of good quality, for every row; null texts score as empty ones."""
    shared = docs.sparkSession.sparkContext.broadcast(weights)  # at most 2**HASH_BITS numbers

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, found in _scores(batch.column(1), shared.value):
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(low, len(found)), pa.array(found)],
                                                 ["id", "score"])

    kind = docs.schema[id_column].dataType.simpleString()
    return docs.select(F.col(id_column).alias("id"), text).mapInArrow(
        run, f"id {kind}, score double").withColumnRenamed("id", id_column)


def keep(docs: DataFrame, weights: tuple[np.ndarray, np.ndarray], text: str = "text", least: float = 0.5) -> DataFrame:
    """The rows of `docs`, with all their columns, whose text scores at least `least`."""
    shared = docs.sparkSession.sparkContext.broadcast(weights)
    at = docs.columns.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [x for _, x in _scores(batch.column(at), shared.value)]
            if found:
                yield batch.filter(pa.array(np.concatenate(found) >= least))

    return docs.mapInArrow(run, docs.schema)


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Score all documents by labels of two thirds of them; the rest shows how well the scores carry over."""
    docs, labels = (spark.read.parquet(f"{root}/{name}.parquet") for name in ("documents", "labels"))
    held_out = remainder("doc_id", 3) == 1
    scored = score(docs, train(docs, labels.where(~held_out)))
    return scored.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))
