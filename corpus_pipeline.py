"""From raw documents to packed training sequences, in five stages.

Every stage takes (spark, docs, folder of tables) and returns a table, which is
written and read again before the next one.  Run the whole with `run`.

Stages judge rows, not ids: a row without id or with the id of another one is
kept or removed for its own text.  A null text counts as an empty one.  An empty
table stays empty.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from armwise.llm import decontamination, line_dedup, near_duplicates, quality_classifier, token_packing
from armwise.session import scratch_path


def keep_good_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the classifier, learned from all labels, takes for good ones."""
    labels = spark.read.parquet(f"{root}/labels.parquet")
    weights = quality_classifier.train(spark.read.parquet(f"{root}/documents.parquet"), labels)
    return quality_classifier.keep(docs, weights)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, without the long lines that at least five of them share."""
    kept = line_dedup.remove_shared_lines(docs)
    return kept.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The document with the least id of every group of near duplicates, and all documents without words."""
    return near_duplicates.one_of_each_group(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that don't hold benchmark passages."""
    found = decontamination.contamination(docs, spark.read.parquet(f"{root}/benchmark.parquet"))
    bad = found.where("contaminated").select(F.col("row").alias("_row")).distinct()
    keyed = docs.withColumn("_row", F.xxhash64("doc_id", "text"))
    return keyed.join(bad.hint("shuffle_hash"), "_row", "left_anti").select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    return token_packing.pack_table(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


STAGES = [
    ("quality classifier", keep_good_quality),
    ("line dedup", drop_shared_lines),
    ("near duplicates", keep_one_of_similar),
    ("benchmark decontamination", drop_contaminated),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents table in the folder `root`."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    folder = scratch_path(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, root).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
