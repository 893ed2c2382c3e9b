"""Classifiers on rows with missing features: every row is scored, by the means of the training rows."""

from __future__ import annotations

import pytest
from pyspark.ml.classification import DecisionTreeClassifier

from armwise.operators import learners
from armwise.plans import responder_jobs
from armwise.sources.tables import read_features

# Class 1 has high values of `a`; in each fold one row lacks it.
ROWS = [(i, i % 2, None if i in (4, 9) else float(10 * (i % 2) + i % 3), 1.0 + i % 4, float(i % 2)) for i in range(24)]


@pytest.fixture(scope="module")
def rows(spark):
    return spark.createDataFrame([(i, i // 2 % 2, a, b, y) for i, _, a, b, y in ROWS],
                                 "row_no long, fold int, a double, b double, label double")


def test_missing_features_take_the_training_mean(rows):
    tree = DecisionTreeClassifier(featuresCol="features", labelCol="label", maxDepth=2)
    model = learners.on_features(tree, ["a", "b"]).fit(rows.where("fold = 0"))
    known = [a for i, _, a, _, _ in ROWS if i // 2 % 2 == 0 and a is not None]
    got = {r.row_no: r for r in model.transform(rows).collect()}
    assert len(got) == len(ROWS)
    assert got[4].features[0] == pytest.approx(sum(known) / len(known))
    assert got[5].features[0] == 12.0


@pytest.mark.parametrize("score_by", ["auc", "f1", "accuracy"])
def test_search_takes_the_first_of_equal_candidates(rows, score_by):
    tree = DecisionTreeClassifier(featuresCol="features", labelCol="label")
    full = rows.where("a is not null")
    model, scores = learners.grid_search(full, learners.on_features(tree, ["a", "b"]), {"maxDepth": [0, 1, 2]},
                                         "classification", score_by=score_by)
    assert [s[3] for s in scores] == [False, True, False]
    assert [s[2] for s in scores][1:] == [1.0, 1.0]
    assert model.stages[-1].depth == 1


def test_batch_score_takes_a_fitted_pipeline_and_scores_every_row(spark, sf0001):
    data = responder_jobs.prepared(spark, sf0001)
    tree = DecisionTreeClassifier(featuresCol="features", labelCol="label", maxDepth=1)
    model = learners.on_features(tree, responder_jobs.FEATURE_COLUMNS, scaled=True).fit(data)
    scored = responder_jobs.batch_score(spark, sf0001, model=model)
    assert scored.count() == read_features(spark, sf0001).count()
    assert scored.select("prob").distinct().count() <= 2
