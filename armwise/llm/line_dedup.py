"""Remove lines that many documents share, with an index of line hashes kept in levelled sorted runs.

Documents arrive in batches.  Each batch is anti-joined to the runs: the keys
that no run holds are new, and become the batch's own run with the document
that keeps the line.  When a level has collected enough runs, they are merged
into one run of the next level, so a batch never meets many runs.  Runs share no
keys, so merging only sorts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from armwise.llm.url_filters import LOWER, UPPER
from armwise.session import cut_lineage, scratch_path

LEAST_CHARACTERS, LEAST_DOCUMENTS = 40, 5
BATCHES, RUNS_PER_LEVEL = 3, 2
SPACE = " \t\n\x0b\f\r"
KEY = ["key", "check"]


def fold_case(text: Column) -> Column:
    """A-Z in lower case, all other letters as they are; the short way for pure ASCII text."""
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))


class LineRuns:
    """The runs of an index in a shared folder: key, check (two hashes of a line) and the document that keeps it."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder
        self.levels: list[list[str]] = [[]]
        self.written = 0

    def _write(self, run: DataFrame) -> str:
        path = f"{self.folder}/run-{self.written}"
        self.written += 1
        run.sortWithinPartitions(*KEY).write.parquet(path)
        return path

    def table(self) -> DataFrame | None:
        paths = [p for level in self.levels for p in level]
        return self.spark.read.parquet(*paths) if paths else None

    def add(self, batch: DataFrame) -> None:
        """Add the keys of `batch` (key, check, keeper) that no run holds yet; one row per key."""
        known = self.table()
        self.levels[0].append(self._write(batch if known is None else batch.join(known, KEY, "left_anti")))
        for level, runs in enumerate(self.levels):
            if len(runs) > RUNS_PER_LEVEL:
                merged = self._write(self.spark.read.parquet(*runs).repartition(*KEY))
                if level + 1 == len(self.levels):
                    self.levels.append([])
                self.levels[level + 1].append(merged)
                self.levels[level] = []


def remove_shared_lines(docs: DataFrame, id_column: str = "doc_id", text: str = "text",
                        least_characters: int = LEAST_CHARACTERS, least_documents: int = LEAST_DOCUMENTS,
                        batches: int = BATCHES) -> DataFrame:
    """All columns of `docs` with the shared lines taken out of `text`, and `n_lines` and `n_dropped`.

    A line's key is the line without white space at its ends and without the case of A-Z.  Keys of enough characters
    in enough documents stay only in the document with the largest id.  A null or empty text is one empty line; a
    null text becomes an empty one if nothing is dropped from it.  Rows with one id are one document (rows without
    id too, the lowest); a document holds a key once, however often it repeats the line.
    """
    spark = docs.sparkSession
    whole = F.coalesce(F.col(text), F.lit(""))
    lines = F.split(whole, "\n", -1)
    # The row's own hash, as rows with one id may differ in text.
    row = F.xxhash64(F.col(id_column), whole)
    line = F.col("line")
    long = docs.select(F.col(id_column).alias("id"), row.alias("row"), F.posexplode(lines).alias("at", "line")).where(
        F.length(line) >= least_characters).withColumn("line", F.trim(line, F.lit(SPACE))).where(
        F.length(line) >= least_characters).withColumn("line", fold_case(line))
    keys = cut_lineage(long.select("id", "row", "at", F.xxhash64("line").alias("key"), F.hash("line").alias("check")))

    # Batches from the largest ids down: the first document that holds a line keeps it.
    bounds = keys.select(F.percentile_approx(F.col("id"), [i / batches for i in range(1, batches)])).first()[0] or []
    bounds = sorted(set(bounds))
    parts = [F.col("id") > b for b in reversed(bounds)]
    index = LineRuns(spark, scratch_path(spark, "line-runs"))
    counts = None
    for i in range(len(parts) + 1):
        later = parts[i - 1] if i else F.lit(False)
        own = parts[i] if i < len(parts) else F.lit(True)
        batch = keys.where(F.coalesce(own, F.lit(False)) & ~F.coalesce(later, F.lit(False)))
        held = cut_lineage(batch.select(*KEY, "id").distinct().groupBy(*KEY).agg(
            F.max("id").alias("keeper"), F.count("*").alias("documents")))
        index.add(held.drop("documents"))
        counts = held if counts is None else counts.union(held)
    shared = counts.groupBy(*KEY).agg(F.sum("documents").alias("documents")).where(
        F.col("documents") >= least_documents).select(*KEY)
    shared = cut_lineage(shared.join(index.table(), KEY))

    drops = keys.join(shared, KEY).where(~F.col("id").eqNullSafe(F.col("keeper"))).groupBy("row").agg(
        F.collect_set("at").alias("_drops"))
    stay = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("_drops"))
    kept = F.array_join(F.transform(stay, lambda i: F.get(lines, i)), "\n")
    joined = docs.withColumn("_row", row).join(
        drops.withColumnRenamed("row", "_row").hint("shuffle_hash"), "_row", "left")
    none = F.col("_drops").isNull()
    return joined.select(
        *(F.when(none, whole).otherwise(kept).alias(c) if c == text else F.col(c) for c in docs.columns
          if c not in ("n_lines", "n_dropped")),
        F.size(lines).cast("long").alias("n_lines"),
        F.when(none, 0).otherwise(F.size("_drops")).cast("long").alias("n_dropped"))


def documents_without_shared_lines(spark: SparkSession, root: str) -> DataFrame:
    """How many lines each document loses, and a digest of what stays."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    return remove_shared_lines(docs).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.encode("text", "UTF-8"), 256).alias("kept_sha256"))
