"""Jobs over the second survey (profiles): encoders and vocabularies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from armwise.operators import encoders
from armwise.sources.tables import read_table

SINGLE_FIELDS = ["group", "birth_sex", "prior_meditate", "ethnicity"]
MULTI_FIELDS = ["diagnosed_anxiety", "diagnosed_disorders"]
FLAG_PREFIXES = {"diagnosed_anxiety": "DA_", "diagnosed_disorders": "DD_"}


def center_binary_meditate(spark: SparkSession, root: str) -> DataFrame:
    """Prior meditation as -0.5/+0.5; fails unless the answer has two levels."""
    return encoders.center_binary(read_table(spark, root, "profiles"), "prior_meditate")


def ethnicity_dummies(spark: SparkSession, root: str) -> DataFrame:
    """Drop-last dummy coding of ethnicity, long form."""
    return encoders.dummy_encode(read_table(spark, root, "profiles"), "ethnicity")


def diagnosis_flags(spark: SparkSession, root: str) -> DataFrame:
    """Exact-token multi-hot flags of the two diagnosis answers, long form."""
    return encoders.multi_hot(read_table(spark, root, "profiles"), FLAG_PREFIXES)


def profile_levels(spark: SparkSession, root: str) -> DataFrame:
    """Vocabulary of each categorical and multi-select field with subject counts."""
    return encoders.field_levels(read_table(spark, root, "profiles"), SINGLE_FIELDS, MULTI_FIELDS)
