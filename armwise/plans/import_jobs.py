"""Loading the study's own files: keyless CSV sets and the clinic's workbooks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DoubleType, LongType, StringType, StructType, TimestampType

from armwise.sources.csv_lines import numbered_lines, paired_by_line
from armwise.sources.tables import FEATURE_COLUMNS, VISIT_SCORES
from armwise.sources.workbooks import read_workbooks

LABELS = ("responder_state", "responder_trait")

VISIT_SCHEMA = StructType().add("visit_id", LongType()).add("subject_id", LongType()).add("event_name", StringType())
for _score in VISIT_SCORES:
    VISIT_SCHEMA = VISIT_SCHEMA.add(_score, DoubleType())
VISIT_SCHEMA = VISIT_SCHEMA.add("recorded_at", TimestampType())


def import_feature_files(spark: SparkSession, folder: str) -> DataFrame:
    """The classifiers' input from the sets `features`, `responder_state` and `responder_trait` in `folder`.

    The i-th data line of each label set belongs to the i-th of the features; the job fails if they differ in length.
    """
    features = numbered_lines(spark, f"{folder}/features", ", ".join(f"{c} double" for c in FEATURE_COLUMNS))
    labels = [numbered_lines(spark, f"{folder}/{name}", f"{name} int") for name in LABELS]
    return paired_by_line([features, *labels])


def import_visit_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """The visit records of all workbooks in `folder`, one row per visit."""
    return read_workbooks(spark, folder, VISIT_SCHEMA)
