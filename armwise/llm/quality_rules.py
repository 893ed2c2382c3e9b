"""Rule-based quality filter: repetition and length rules, and perplexity bands for every language.

The perplexity comes from Kneser-Ney models of byte n-grams counted over all
texts labelled good, so noise stays surprising however much of it the corpus
holds.  Each text is scored by a model that has not seen it.  Text of its own
language is predictable to a narrow degree, so each language gets a lower bound
(boilerplate, repeated symbols) and an upper bound (noise, broken encodings),
placed where they part its rows labelled good from those labelled bad.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from armwise.llm.kneser_ney import KneserNey, byte_symbols, fit, packed
from armwise.llm.sorted_arrays import BLOCK_SCHEMA, SortedTable, blocks, sum_blocks
from armwise.llm.text_arrays import TextBlock, mix, text_blocks, windows
from armwise.session import cut_lineage, scratch_path

ORDER, BYTE_BITS = 6, 8
SYMBOLS = "#*$%&|<>"
LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50
#: For languages without labels: half the width of a band in robust standard deviations of the log perplexity, and the
#: least half width.
BAND_WIDTH, LEAST_HALF_WIDTH = 5.0, 0.03
#: Labelled rows are counted in steps of 1 / STEPS of the log perplexity.
STEPS = 1000

_IS_SYMBOL = np.isin(np.arange(256), np.frombuffer(SYMBOLS.encode(), np.uint8))
_STARTS_CHARACTER = (np.arange(256) & 0xC0) != 0x80

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def repetition_counts(block: TextBlock) -> dict[str, np.ndarray]:
    """Per text: words, their characters, symbols, lines equal to an earlier line, and words in repeated triples."""
    words, lines = block.words(fold_case=False), block.lines()
    characters = np.concatenate([[0], np.cumsum(_STARTS_CHARACTER[block.data])])
    own = np.unique(mix(lines.hash + lines.row.astype(np.uint64)), return_index=True)[1]
    triples, first = windows(words, 3)
    _, back, times = np.unique(mix(triples + words.row[first].astype(np.uint64)),
                               return_inverse=True, return_counts=True)
    repeated = np.zeros(len(words.row) + 2, bool)
    at = first[times[back] > 1] if len(first) else first
    for i in range(3):
        repeated[at + i] = True
    return {"n_words": words.per_row(), "word_chars": words.per_row(characters[words.end] - characters[words.start]),
            "n_symbols": block.count(_IS_SYMBOL),
            "n_dup_lines": lines.per_row() - np.bincount(lines.row[own], minlength=block.rows),
            "n_repeat_words": words.per_row(repeated[:len(words.row)])}


def label_table(labels: DataFrame, kind: str, id_column: str = "doc_id", label: str = "quality") -> SortedTable:
    """How many labels of 1 and of 0 each id has, by the hash of the id as a `kind`; null ids and others are left out."""
    spark = labels.sparkSession
    segments = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def parts():
            for batch in batches:
                good = batch.column(1).to_numpy()
                yield batch.column(0).to_numpy().view(np.uint64), np.column_stack([good, 1 - good])
        yield from blocks(parts(), segments)

    known = labels.where(F.col(label).isin(0, 1) & F.col(id_column).isNotNull())
    return sum_blocks(known.select(F.xxhash64(F.col(id_column).cast(kind)), F.col(label).cast("long")).mapInArrow(
        count, BLOCK_SCHEMA), scratch_path(spark, "labels"), segments, 2)


def _labels_of(known: SortedTable | None, keys: pa.Array) -> np.ndarray:
    """1 for ids labelled good only, 0 for ids with a bad label, and -1 for the others."""
    if known is None:
        return np.full(len(keys), -1)
    good, bad = known.find(keys.to_numpy().view(np.uint64)).T
    return np.where(bad > 0, 0, np.where(good > 0, 1, -1))


def learn(docs: DataFrame, known: SortedTable | None, id_column: str = "doc_id",
          text: str = "text") -> list[KneserNey]:
    """Two models, each of the good texts in one half of the corpus, for scoring the other half.

    Equal texts are in the same half (see `_half`).  Without any good label, one model of all texts.
    """
    if known is None or not known.total:
        return [fit(docs, text, byte_symbols, ORDER, BYTE_BITS)]

    def good(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(_labels_of(known, batch.column(0)) == 1)).select([1])

    def half(number: int) -> DataFrame:
        rows = docs.where(_half(text) == number).select(F.xxhash64(id_column), F.col(text).alias("text"))
        return rows.mapInArrow(good, "text string")

    return [fit(half(1 - number), "text", byte_symbols, ORDER, BYTE_BITS) for number in (0, 1)]


def _half(text: str) -> Column:
    return F.pmod(F.xxhash64(text), F.lit(2))


def measure(docs: DataFrame, models: Sequence[KneserNey], known: SortedTable | None = None, id_column: str = "doc_id",
            text: str = "text", language: str = "lang") -> DataFrame:
    """Counts, log perplexity (per byte, base 10) and `label` (-1 for none) of every row; null texts count as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels, halves = _labels_of(known, batch.column(3)), batch.column(4).to_numpy() % len(models)
            for low, block in text_blocks(batch.column(2)):
                counts = repetition_counts(block)
                keys, row = packed(*byte_symbols(block), block.rows, ORDER, BYTE_BITS)
                likely, half = np.zeros(len(keys)), halves[low:low + block.rows][row]
                for number, model in enumerate(models):
                    likely[half == number] = model.log10(keys[half == number])
                bits = -np.bincount(row, likely, block.rows) / np.bincount(row, minlength=block.rows)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(low, block.rows), batch.column(1).slice(low, block.rows),
                     *(pa.array(counts[c].astype(np.int64)) for c in COUNTS), pa.array(bits),
                     pa.array(labels[low:low + block.rows], pa.int32())],
                    ["id", "language", *COUNTS, "log_perplexity", "label"])

    kind = docs.schema[id_column].dataType.simpleString()
    return docs.select(
        F.col(id_column).alias("id"), F.col(language).cast("string").alias("language"), text, F.xxhash64(id_column),
        _half(text)).mapInArrow(
        run, f"id {kind}, language string, {', '.join(f'{c} long' for c in COUNTS)}, log_perplexity double, label int"
    ).withColumnRenamed("id", id_column)


def _base_failed() -> Column:
    return (F.col("n_words") < LEAST_WORDS) | (
        100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))


def best_band(step: np.ndarray, good: np.ndarray, bad: np.ndarray) -> tuple[float, float]:
    """The bounds with the fewest labelled rows on the wrong side, from the rows' numbers at each distinct `step`.

    A bound lies halfway to the next labelled row outside; where there is none, as far out as the good rows reach from
    end to end.
    """
    order = np.argsort(step)
    step, gain = step[order].astype(float), (good - bad)[order]
    total = np.concatenate([[0], np.cumsum(gain)])
    last = int(np.argmax(total[1:] - np.minimum.accumulate(total[:-1])))
    first = int(np.argmin(total[:last + 1]))
    reach = max(step[last] - step[first], LEAST_HALF_WIDTH * STEPS)
    low = (step[first] + step[first - 1]) / 2 if first else step[first] - reach
    high = (step[last] + step[last + 1]) / 2 if last + 1 < len(step) else step[last] + reach
    return low / STEPS, high / STEPS


def perplexity_bands(measured: DataFrame) -> DataFrame:
    """Lower and upper bound of the log perplexity per language (null is a language of its own).

    The labelled rows that pass the base rules set a band.  In a language without good ones, the median and spread of
    all texts that are long enough do; a language without any gets none.
    """
    long = measured.where(F.col("n_words") >= LEAST_WORDS)
    quarter = F.percentile_approx("log_perplexity", [0.25, 0.5, 0.75], 10_000)
    spread = F.greatest((F.col("q")[2] - F.col("q")[0]) / 1.349 * BAND_WIDTH, F.lit(LEAST_HALF_WIDTH))
    own = long.groupBy("language").agg(quarter.alias("q")).select(
        F.col("language").alias("band_of"), (F.col("q")[1] - spread).alias("own_lowest"),
        (F.col("q")[1] + spread).alias("own_highest"))

    def place(rows: pd.DataFrame) -> pd.DataFrame:
        if not rows["good"].any():
            return pd.DataFrame({"language": [], "lowest": [], "highest": []})
        low, high = best_band(*(rows[c].to_numpy() for c in ("step", "good", "bad")))
        return pd.DataFrame({"language": rows["language"].iloc[:1], "lowest": [low], "highest": [high]})

    # A few thousand steps per language at most, whatever the number of rows.
    steps = measured.where((F.col("label") >= 0) & ~_base_failed()).groupBy(
        "language", F.round(F.col("log_perplexity") * STEPS).cast("long").alias("step")).agg(
        F.sum("label").alias("good"), F.sum(1 - F.col("label")).alias("bad"))
    placed = steps.groupBy("language").applyInPandas(place, "language string, lowest double, highest double")
    return own.join(placed, F.col("band_of").eqNullSafe(F.col("language")), "left").select(
        "band_of", F.coalesce("lowest", "own_lowest").alias("lowest"),
        F.coalesce("highest", "own_highest").alias("highest"))


def judge(docs: DataFrame, labels: DataFrame | None = None, id_column: str = "doc_id", text: str = "text",
          language: str = "lang", label: str = "quality") -> DataFrame:
    """Counts, rule failures and the verdict `kept` for every row of `docs`.

    A document fails the base rules with too few words or too many repeated ones, and the band of its language with
    too low or too high a perplexity.  `labels` says which ids are good (1) and bad (0).  Repeated and null ids are
    judged row by row.
    """
    known = None if labels is None else label_table(
        labels, docs.schema[id_column].dataType.simpleString(), id_column, label)
    measured = cut_lineage(measure(docs, learn(docs, known, id_column, text), known, id_column, text, language))
    bands = perplexity_bands(measured)
    failed = _base_failed()
    outside = ~F.coalesce(F.col("log_perplexity").between(F.col("lowest"), F.col("highest")), F.lit(True))
    # One row per language code: tiny beside the documents.
    judged = measured.join(F.broadcast(bands), F.col("language").eqNullSafe(F.col("band_of")), "left")
    return judged.select(
        id_column, *COUNTS, failed.alias("base_failed"), (~failed & ~outside).alias("kept"),
        F.pow(F.lit(10.0), "log_perplexity").alias("perplexity"), outside.alias("outside_band"), "language")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Judge every document of the corpus."""
    return judge(*(spark.read.parquet(f"{root}/{name}.parquet") for name in ("documents", "labels")))
