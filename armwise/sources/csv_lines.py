"""Data sets without keys: CSV files whose i-th lines belong together.

Lines are numbered over all files of a set, in the order of the file names, from
a count per piece of a file.  No task sees more than its own piece, and splitting
a set into more files changes nothing.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

POSITION = "position"


def numbered_lines(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The data lines of the CSV files in `path`, each file with a header, numbered from 1 as `position`.

    An empty field is null.  The reader skips blank lines, so a set of one column must not have empty fields.
    """
    lines = spark.read.schema(schema).option("header", True).option("enforceSchema", False).csv(path)
    piece = ["_file", "_start"]
    # Inside a piece, rows come in file order and their ids are consecutive.
    lines = lines.select("*", F.col("_metadata.file_path").alias("_file"),
                         F.col("_metadata.file_block_start").alias("_start"), F.monotonically_increasing_id().alias("_id"))
    sizes = lines.groupBy(*piece).agg(F.count(F.lit(1)).alias("_size"), F.min("_id").alias("_first"))
    # One row for each piece of a file, so one task can add them up.
    before = F.sum("_size").over(Window.orderBy(*piece)) - F.col("_size")
    starts = sizes.select(*piece, (before - F.col("_first") + 1).alias("_shift"))
    return lines.join(starts, piece).select(
        (F.col("_id") + F.col("_shift")).alias(POSITION), *[c for c in lines.columns if not c.startswith("_")])


def paired_by_line(sets: list[DataFrame]) -> DataFrame:
    """Join numbered sets line by line; fails if they differ in their number of lines."""
    counts = [s.count() for s in sets]
    if len(set(counts)) > 1:
        raise ValueError(f"the sets have different numbers of lines: {counts}")
    return reduce(lambda a, b: a.join(b, POSITION), sets)
