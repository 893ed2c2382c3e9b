"""The mixed model at the boundary and the elastic-net solver, against direct minimization. Rows are made up for the test."""

from __future__ import annotations

import numpy as np
import pytest

from armwise.operators import advantage, gram, linear, outcomes

TIMES = np.array([0.0, 0.5, 1.0])


def reml_loss(y, g, sigma2):
    """Minus twice the restricted log likelihood, from the whole covariance matrix of each subject's three values."""
    z = np.column_stack([np.ones(3), TIMES])
    v = z @ g @ z.T + sigma2 * np.eye(3)
    inverse = np.linalg.inv(v)
    beta = np.linalg.solve(z.T @ inverse @ z, z.T @ inverse @ y.mean(axis=0))
    e = y - z @ beta
    return (len(y) * np.log(np.linalg.det(v)) + np.log(np.linalg.det(len(y) * z.T @ inverse @ z))
            + np.einsum("ij,jk,ik->", e, inverse, e))


@pytest.mark.parametrize("slope_sd, boundary", [(2.0, False), (-0.8, True)])
def test_mixed_model_maximizes_the_restricted_likelihood(spark, slope_sd, boundary):
    source = np.random.default_rng(8)
    y = source.normal(size=(60, 1)) + source.normal(size=(60, 3))
    # Slopes that vary by themselves, or less than the values' error alone would make them.
    y += slope_sd * (source.normal(size=(60, 1)) if slope_sd > 0 else y[:, [2]] - y[:, [0]]) * TIMES
    rows = [(i, "treated", float(t), float(v)) for i, own in enumerate(y) for t, v in zip(TIMES, own)]
    table = spark.createDataFrame(rows, "subject_id long, arm string, time double, composite double")
    slopes, fit = outcomes.mixed_model_slopes(table)
    assert fit["boundary"] is boundary
    g, sigma2 = np.array(fit["g"]), fit["residual_variance"]
    assert np.linalg.eigvalsh(g).min() >= -1e-12
    best = reml_loss(y, g, sigma2)
    root = np.linalg.cholesky(g + 1e-12 * np.eye(2))
    for step in (0.3, 0.03, 0.003):
        for _ in range(300):
            other = root + step * np.tril(source.normal(size=(2, 2)))
            assert reml_loss(y, other @ other.T, sigma2 * np.exp(step * source.normal())) >= best - 1e-7
    z = np.column_stack([np.ones(3), TIMES])
    v = np.linalg.inv(z @ g @ z.T + sigma2 * np.eye(3))
    beta = np.linalg.solve(z.T @ v @ z, z.T @ v @ y.mean(axis=0))
    expected = (g @ z.T @ v @ (y - z @ beta).T)[1]
    got = {r.subject_id: r.y for r in slopes.collect()}
    assert [got[i] for i in range(60)] == pytest.approx(expected.tolist(), abs=1e-9)


def test_elastic_nets_with_more_features_than_rows_equal_coordinate_descent():
    source = np.random.default_rng(3)
    x = source.normal(size=(20, 5)) @ source.normal(size=(5, 45)) + source.normal(size=(20, 45))
    x[:, 3], x[:, 8] = 0.0, x[:, 7]  # a constant and a repeated feature
    data = np.column_stack([x, x[:, :4].sum(axis=1) + source.normal(size=20)])
    m = linear.Moments(20, data.mean(axis=0), np.cov(data.T, bias=True))
    features, candidates = [f"f{i}" for i in range(45)], linear.enet_candidates()
    gram_x, b, _ = linear._standardized(m)
    for c, fit in zip(candidates, linear.fit_candidates(m, features, candidates)):
        w, l1, l2 = fit.scaled_coef, c["alpha"] * c["l1_ratio"], c["alpha"] * (1 - c["l1_ratio"])
        slope = gram_x @ w + l2 * w - b
        # The conditions that only the minimum meets.
        assert np.all(np.where(w == 0, np.abs(slope) - l1, np.abs(slope + l1 * np.sign(w))) < 1e-6)
        if c["alpha"] > 0.1:
            plain = linear.elastic_net(m, features, c["alpha"], c["l1_ratio"])
            assert np.allclose(fit.apply(x), plain.apply(x), atol=1e-4)


def test_r_squared_of_each_feature_on_the_others():
    source = np.random.default_rng(5)
    x = source.normal(size=(50, 5))
    x[:, 1] += x[:, 0]
    x = np.column_stack([x, x[:, 2] + x[:, 3], np.ones(50)])
    r2 = gram.r_squared_each(gram.correlation({"cov": np.cov(x.T)}))
    for j in (0, 1, 4):
        others = np.column_stack([np.ones(50), np.delete(x, [j, 5, 6], axis=1)])
        e = x[:, j] - others @ np.linalg.lstsq(others, x[:, j], rcond=None)[0]
        assert r2[j] == pytest.approx(1 - e.var() / x[:, j].var())
    assert r2[[2, 3, 5]].tolist() == [1.0] * 3 and np.isnan(r2[6])


def test_moments_of_overlapping_groups_equal_those_of_copied_rows(spark):
    source = np.random.default_rng(3)
    x = source.normal(size=(200, 3))
    member = [sorted(map(int, source.choice(5, size=i % 4, replace=False))) for i in range(200)]
    rows = [(groups, *map(float, r)) for groups, r in zip(member, x)] + [([0, 1], None, 1.0, 1.0)]
    table = spark.createDataFrame(rows, "groups array<int>, a double, b double, y double").repartition(3)
    found = {r["_group"]: r for r in linear.shared_moments(table, "groups", ["a", "b"], "y").collect()}
    assert sorted(found) == [0, 1, 2, 3, 4]
    for group, r in found.items():
        own = x[[group in groups for groups in member]]
        assert r["_n"] == len(own)
        assert r["_mean"] == pytest.approx(own.mean(axis=0))
        assert r["_cov"] == pytest.approx(np.cov(own.T, bias=True).ravel())


def test_folds_of_few_bytes_are_still_dealt_by_many_tasks(spark):
    table = spark.range(90).selectExpr("id as subject_id", "if(id % 2 = 0, 'treated', 'control') as arm")
    inner = advantage.search_blocks(table)[1]
    assert inner.rdd.getNumPartitions() == advantage.FOLD_TASKS
    sizes = inner.groupBy("arm", "train_set", "repeat", "inner").count().collect()
    assert len(sizes) == 2 * 4 * 10 * 3
    assert {r["count"] for r in sizes} == {10, 15}
