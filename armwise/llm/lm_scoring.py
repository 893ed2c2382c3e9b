"""Language-model scores of whole documents from a word model learned on part of them."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from armwise.llm.kneser_ney import KneserNey, fit, packed, word_symbols
from armwise.llm.sorted_arrays import BLOCK_SCHEMA, SortedTable, blocks, sum_blocks
from armwise.llm.text_arrays import text_blocks
from armwise.session import scratch_path

ORDER, WORD_BITS = 2, 32
SMOOTHING = 0.1


@dataclass(frozen=True)
class WordModel:
    """A Kneser-Ney word model beside exact word counts of the same texts; `texts` counts their ends."""

    ngrams: KneserNey
    words: SortedTable
    texts: int

    @property
    def tokens(self) -> int:
        return self.words.total + self.texts


def fit_words(docs: DataFrame, text: str = "text") -> WordModel:
    """Learn from every row of `docs`; null texts are empty texts. An empty table gives a model without words."""
    spark = docs.sparkSession
    segments = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def parts():
            for batch in batches:
                for _, block in text_blocks(batch.column(0)):
                    words = block.words().hash
                    yield words, np.ones((len(words), 1), np.int64)
        yield from blocks(parts(), segments)

    words = sum_blocks(docs.select(text).mapInArrow(count, BLOCK_SCHEMA), scratch_path(spark, "word-counts"),
                       segments, kind="int64")
    return WordModel(fit(docs, text, word_symbols, ORDER, WORD_BITS), words, docs.count())


def score_texts(docs: DataFrame, model: WordModel, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: tokens (words and one end), how many the model has seen, a smoothed word-frequency score and
    the model's log10 probability of the text with its perplexity per token.

    Every row gives one row, with repeated and null ids too; a null text scores as an empty one.
    """
    total, distinct = model.tokens, model.words.size + (model.texts > 0)
    below = np.log10(total + SMOOTHING * (distinct + 1))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, block in text_blocks(batch.column(1)):
                words = block.words()
                seen = model.words.find(words.hash)[:, 0]
                size = words.per_row().astype(np.int64) + 1
                known = words.per_row(seen > 0).astype(np.int64) + (model.texts > 0)
                base = words.per_row(np.log10(seen + SMOOTHING)) + np.log10(model.texts + SMOOTHING) - size * below
                keys, row = packed(*word_symbols(block), block.rows, ORDER, WORD_BITS)
                likely = np.bincount(row, model.ngrams.log10(keys), block.rows)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(low, block.rows), pa.array(size), pa.array(known), pa.array(base),
                     pa.array(likely), pa.array(10 ** np.minimum(-likely / size, 300))],
                    ["id", "n_tokens", "n_known", "base_score", "score", "perplexity"])

    kind = docs.schema[id_column].dataType.simpleString()
    return docs.select(F.col(id_column).alias("id"), text).mapInArrow(
        score, f"id {kind}, n_tokens long, n_known long, base_score double, score double, perplexity double"
    ).withColumnRenamed("id", id_column)


def remainder(id_column: str, folds: int) -> Column:
    """A fold number from the id's decimal text, the same in any engine; a null id counts as empty text."""
    return F.crc32(F.coalesce(F.col(id_column).cast("string"), F.lit(""))) % folds


def held_out_scores(spark: SparkSession, root: str) -> DataFrame:
    """Score all documents by a model of nine tenths of them; the rest shows how well it carries over."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    model = fit_words(docs.where(remainder("doc_id", 10) != 0))
    return score_texts(docs, model).select(
        "doc_id", (remainder("doc_id", 10) == 0).alias("held_out"), "n_tokens", "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score", "perplexity")
