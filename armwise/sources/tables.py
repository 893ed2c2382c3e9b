"""Reading the trial's tables from a folder of Parquet files.

Each table is one Parquet dataset `<root>/<name>.parquet`.  Reads are lazy:
Catalyst prunes columns and pushes filters into the scan, so a job that needs
two columns of `answers` reads only those two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# The 21 numeric modelling features of the feature table, in table order.
FEATURE_COLUMNS = (
    "stai_state", "stai_trait", "promis_total", "pss_total", "panas_positive",
    "panas_negative", "maas_raw", "maas_mean", "ffmq_total_1", "ffmq_total_2",
    "ffmq_total_3", "ffmq_total_4", "ffmq_observe", "ffmq_describe", "ffmq_act",
    "ffmq_nonjudge", "ffmq_nonreact", "age", "aq_baseline", "tmb_base", "lc_baseline",
)

# The seven questionnaire totals recorded at each visit.
VISIT_SCORES = (
    "stai_state", "stai_trait", "promis_anxiety", "pss_total",
    "panas_positive", "panas_negative", "maas_mean",
)

TREATED_LABEL = "Arm 1: Intervention Group"
CONTROL_LABEL = "Arm 2: Waitlist Control"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One named table of the folder `root`."""
    return spark.read.parquet(table_path(root, name))


def nan_to_null(df: DataFrame, columns) -> DataFrame:
    """Turn NaN into null in the given double columns.

    NaN would otherwise propagate through averages and sort above every
    number; the operators treat a missing measurement as null throughout.
    """
    return df.withColumns({c: F.when(~F.isnan(F.col(c)), F.col(c)) for c in columns})


def read_features(spark: SparkSession, root: str) -> DataFrame:
    """The modelling matrix with NaN read as null."""
    return nan_to_null(read_table(spark, root, "feature_rows"), FEATURE_COLUMNS)
