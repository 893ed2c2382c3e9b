"""Encoders, folds, metrics and few-shot steps on small rows. Rows are made up for the test, and answers worked out by hand."""

from __future__ import annotations

import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from armwise.operators import encoders, folds, questionnaire


@pytest.fixture(scope="module")
def people(spark):
    return spark.createDataFrame([
        (3, " Yes", "b", "Anxiety, Social Anxiety"), (1, "no", "a", "No"), (2, "YES ", None, None), (4, None, "c", "Panic (acute)")],
        "subject_id long, meditates string, region string, conditions string")


def test_two_levels_are_centred_in_order_of_the_subjects(people):
    got = dict(encoders.center_binary(people, "meditates").collect())
    assert got == {1: -0.5, 2: 0.5, 3: 0.5, 4: None}
    with pytest.raises(ValueError, match="exactly two levels, found 3"):
        encoders.center_binary(people, "region")


def test_dummies_leave_out_the_last_level(people):
    got = {(r.subject_id, r.level): r.value for r in encoders.dummy_encode(people, "region").collect()}
    assert got == {(i, level): float((i, level) in ((1, "a"), (3, "b"))) for i in range(1, 5) for level in "ab"}


def test_conditions_become_flags_of_whole_names(people):
    flags = encoders.multi_hot(people, {"conditions": "D_"}).where("value = 1").select("subject_id", "flag").collect()
    assert sorted(map(tuple, flags)) == [(3, "D_Anxiety"), (3, "D_Social_Anxiety"), (4, "D_Panic_acute")]


def test_levels_are_counted_by_subject(people):
    got = sorted(map(tuple, encoders.field_levels(people, ["region"], ["conditions"]).collect()))
    assert got == [("conditions", "Anxiety", 1), ("conditions", "No", 1), ("conditions", "Panic (acute)", 1),
                   ("conditions", "Social Anxiety", 1), ("region", "a", 1), ("region", "b", 1), ("region", "c", 1)]


def test_folds_are_even_within_every_class_and_repeat(spark):
    rows = spark.range(103).select(F.col("id").alias("k"), (F.col("id") % 4 == 0).cast("int").alias("y"))
    for table, keys in ((folds.hash_folds(rows, "k", ["y"], 5, "1"), ["y"]),
                        (folds.repeated_folds(rows, "k", ["y"], 5, [97, 127]), ["repeat", "y"])):
        sizes = table.groupBy(*keys).pivot("fold", list(range(5))).count().collect()
        assert all(max(r[len(keys):]) - min(r[len(keys):]) <= 1 for r in sizes)
    both = folds.repeated_folds(rows, "k", ["y"], 5, [97, 127]).groupBy("k").pivot("repeat").agg(F.first("fold")).collect()
    assert len(both) == 103 and 5 < sum(r["0"] == r["1"] for r in both) < 50


def test_answers_are_written_as_lines(spark):
    scored = spark.createDataFrame([(1, "baseline", "PSS_2", " often "), (1, "baseline", "PSS_10", "never"), (1, "survey2", "AQ7", None)],
                                   "subject_id long, form string, item_code string, raw_answer string")
    labels = spark.createDataFrame([("PSS_2", "Upset?")], "code string, text string")
    row = questionnaire.serialize_subjects(scored, labels).first()
    assert tuple(row) == (1, 2, "Upset?: often\nPSS_10: never")
