"""Groups without usable values keep their rows, and constant columns have no scale. Answers worked out by hand."""

import pytest
from pyspark.sql import functions as F

from armwise.operators import gram, outcomes, standardize


def test_arm_with_only_null_changes_keeps_its_row(spark):
    changes = spark.createDataFrame([("a", "s", -8.0), ("a", "s", None), ("a", "s", 2.0), ("b", "s", None)],
                                    "arm string, score string, change double")
    got = {r["arm"]: (r["n"], r["mean_change"], r["responder_share"]) for r in outcomes.arm_change_means(changes).collect()}
    assert got == {"a": (2, -3.0, 0.5), "b": (0, None, None)}


def test_constant_training_column_is_only_centred(spark):
    rows = [(i, i % 5, 0.1 if i % 5 else 0.1 + i) for i in range(50)]
    long = spark.createDataFrame(rows, "k int, fold int, value double").withColumn("feature", F.lit("x"))
    got = {r["k"]: r["z"] for r in standardize.fold_standardize(long).where("fold = 0").collect()}
    assert got == {k: pytest.approx(v - 0.1) for k, fold, v in rows if fold == 0}


def test_constant_column_has_no_correlation(spark):
    table = spark.createDataFrame([(0.1, float(i), float(i * i)) for i in range(30)], "c double, x double, y double").repartition(4)
    r = gram.correlation(gram.moments(table, ["c", "x", "y"]))
    assert all(v != v for v in r[0])
    assert r[1, 2] == pytest.approx(29 * (15 / (59 * 229)) ** 0.5)  # of 0..n-1 and their squares, n = 30
