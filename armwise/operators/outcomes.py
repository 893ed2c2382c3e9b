"""Longitudinal outcomes from the trial visits.

Input is the output of `cohort.trial_visits`: one row per (subject_id, time)
with the raw visit totals.  Everything is either a per-row expression, a
groupBy keyed by subject, or a global aggregate of bounded width; the mixed
model needs only per-subject moments and one 2 x 2 solve on the driver.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from armwise.operators.ranking import exact_quantiles
from armwise.sources.tables import VISIT_SCORES

ANXIETY_SCORES = ("stai_state", "stai_trait")


def baseline_moments(visits: DataFrame, scores=ANXIETY_SCORES) -> DataFrame:
    """One row: mean and sample deviation of each score at time 0, arms pooled."""
    base = visits.where(F.col("time") == 0.0)
    return base.agg(*[x for s in scores for x in (
        F.avg(s).alias(f"m_{s}"), F.stddev_samp(s).alias(f"s_{s}"))])


def with_zscores(visits: DataFrame, scores=ANXIETY_SCORES) -> DataFrame:
    """Add z_<score> = (value - baseline mean) / baseline sample deviation.

    The one-row moment table is broadcast; no shuffle of the visit rows.
    """
    moments = baseline_moments(visits, scores).withColumn("_one", F.lit(1))
    joined = visits.withColumn("_one", F.lit(1)).join(F.broadcast(moments), "_one").drop("_one")
    return joined.withColumns({
        f"z_{s}": F.try_divide(F.col(s) - F.col(f"m_{s}"), F.col(f"s_{s}")) for s in scores
    }).drop(*[f"{p}_{s}" for s in scores for p in ("m", "s")])


def visit_zscores(visits: DataFrame, scores=ANXIETY_SCORES) -> DataFrame:
    """Long panel: one row per kept visit and score with its raw value and z."""
    z = with_zscores(visits, scores)
    pairs = F.explode(F.array(*[
        F.struct(F.lit(s).alias("score"), F.col(s).cast("double").alias("value"),
                 F.col(f"z_{s}").alias("z")) for s in scores]))
    return z.select("subject_id", "time", "arm", pairs.alias("p")).select(
        "subject_id", "time", "p.score", "arm", "p.value", "p.z")


def composite(visits: DataFrame, scores=ANXIETY_SCORES) -> DataFrame:
    """Per (subject_id, time): mean of the present z-scores, and how many there were."""
    z = with_zscores(visits, scores)
    present = F.array_compact(F.array(*[F.col(f"z_{s}") for s in scores]))
    total = F.aggregate(present, F.lit(0.0), lambda acc, x: acc + x)
    n = F.size(present)
    return z.select(
        "subject_id", "time", "arm",
        F.when(n > 0, total / n).alias("composite"), n.cast("int").alias("n_scores"))


def subject_slopes(panel: DataFrame) -> DataFrame:
    """Least-squares line of composite on time per subject with two or more points."""
    rows = panel.where(F.col("composite").isNotNull())
    per = rows.groupBy("subject_id", "arm").agg(
        F.count(F.lit(1)).cast("int").alias("n_points"),
        F.regr_slope("composite", "time").alias("slope"),
        F.regr_intercept("composite", "time").alias("intercept"))
    return per.where(F.col("n_points") >= 2)


def reml_estimates(s: np.ndarray, rss: float, n: int, z: np.ndarray) -> tuple[np.ndarray, float, bool]:
    """The random effects' covariance, the residual variance, and whether the covariance is singular.

    `s` is the sample covariance of n subjects' least-squares coefficients under their common design `z`, and `rss`
    the sum of their squared residuals.  On axes in which the coefficients' error is sigma2 times the identity, the
    restricted likelihood parts into one term per axis.  An axis that varies less than the error alone would explain
    has no variance of its own, and its variation goes into the estimate of sigma2.
    """
    root = np.linalg.cholesky(z.T @ z)
    size, axes = np.linalg.eigh(root.T @ s @ root)
    squares, freedom = rss, n * (len(z) - z.shape[1])
    empty = 0
    while empty < len(size) and size[empty] < squares / freedom:
        squares, freedom, empty = squares + (n - 1) * size[empty], freedom + n - 1, empty + 1
    sigma2 = squares / freedom
    back = np.linalg.solve(root.T, axes)
    return back @ np.diag(np.maximum(size - sigma2, 0.0)) @ back.T, float(sigma2), empty > 0


def mixed_model_slopes(panel: DataFrame, times=(0.0, 0.5, 1.0)) -> tuple[DataFrame, dict]:
    """Random intercept-and-slope model fitted by REML on a balanced panel.

    Subjects with a non-null composite at every time in `times` form the
    panel.  With a common design Z, REML has a closed form: per-subject
    least-squares coefficients b_i with residual sums RSS_i, residual
    variance sigma2 = sum RSS_i / (n (T - 2)), S the sample covariance of
    the b_i, and G = S - sigma2 (Z'Z)^-1.  The predicted random effects are
    G (G + sigma2 (Z'Z)^-1)^-1 (b_i - mean b); y is their slope part.  When that
    G is not positive semi-definite, the estimate lies on the boundary of the
    parameter space and the fit reports `boundary=True`; see `reml_estimates`.

    Returns (per-subject table, fit summary).  Only the 2 x 2 moments reach
    the driver.
    """
    t_count = len(times)
    rows = panel.where(F.col("composite").isNotNull() & F.col("time").isin(*times))
    per = rows.groupBy("subject_id", "arm").agg(
        F.count(F.lit(1)).alias("k"),
        F.regr_slope("composite", "time").alias("b1"),
        F.regr_intercept("composite", "time").alias("b0"),
        F.regr_syy("composite", "time").alias("syy"),
        F.regr_sxy("composite", "time").alias("sxy"),
        F.regr_sxx("composite", "time").alias("sxx"),
    ).where(F.col("k") == t_count).withColumn(
        "rss", F.col("syy") - F.col("sxy") * F.col("sxy") / F.col("sxx"))
    m = per.agg(
        F.count(F.lit(1)).alias("n"), F.avg("b0").alias("mb0"), F.avg("b1").alias("mb1"),
        F.var_samp("b0").alias("v00"), F.var_samp("b1").alias("v11"),
        F.covar_samp("b0", "b1").alias("v01"), F.sum("rss").alias("rss")).first()
    n = int(m["n"])
    if n < 3:
        raise ValueError("the mixed model needs at least three complete subjects")
    z = np.column_stack([np.ones(t_count), np.asarray(times, dtype=float)])
    s = np.array([[m["v00"], m["v01"]], [m["v01"], m["v11"]]], dtype=float)
    g, sigma2, boundary = reml_estimates(s, float(m["rss"]), n, z)
    shrink = g @ np.linalg.inv(g + sigma2 * np.linalg.inv(z.T @ z))
    c10, c11 = float(shrink[1, 0]), float(shrink[1, 1])
    fixed = float(m["mb1"])
    y = F.lit(c10) * (F.col("b0") - F.lit(float(m["mb0"]))) + F.lit(c11) * (F.col("b1") - F.lit(fixed))
    out = per.select("subject_id", "arm", y.alias("y")).select(
        "subject_id", "arm", "y", (F.lit(fixed) + F.col("y")).alias("total_slope"),
        F.lit(fixed).alias("fixed_slope"))
    fit = {"n_subjects": n, "fixed_intercept": float(m["mb0"]), "fixed_slope": fixed,
           "residual_variance": sigma2, "g": g.tolist(), "boundary": boundary}
    return out, fit


def baseline_final(visits: DataFrame, scores=VISIT_SCORES) -> DataFrame:
    """Per subject with visits at time 0 and 1: the raw baseline and final of each score."""
    per = visits.groupBy("subject_id", "arm").agg(
        F.count_if(F.col("time") == 0.0).alias("has0"),
        F.count_if(F.col("time") == 1.0).alias("has1"),
        *[x for s in scores for x in (
            F.max(F.when(F.col("time") == 0.0, F.col(s))).alias(f"{s}__0"),
            F.max(F.when(F.col("time") == 1.0, F.col(s))).alias(f"{s}__1"))])
    return per.where((F.col("has0") > 0) & (F.col("has1") > 0)).drop("has0", "has1")


def change_scores(visits: DataFrame, scores=VISIT_SCORES) -> DataFrame:
    """Final minus baseline raw score per subject and score."""
    wide = baseline_final(visits, scores)
    pairs = F.explode(F.array(*[
        F.struct(F.lit(s).alias("score"), F.col(f"{s}__0").cast("double").alias("baseline"),
                 F.col(f"{s}__1").cast("double").alias("final")) for s in scores]))
    return wide.select("subject_id", "arm", pairs.alias("p")).select(
        "subject_id", "p.score", "arm", "p.baseline", "p.final",
        (F.col("p.final") - F.col("p.baseline")).alias("change"))


def responder_labels(visits: DataFrame, threshold: float = 7.0) -> DataFrame:
    """Responder when the score fell by at least `threshold` from baseline to final."""
    wide = baseline_final(visits, ANXIETY_SCORES)

    def label(s):
        drop = F.col(f"{s}__0") - F.col(f"{s}__1")
        return F.when(drop.isNotNull(), (drop >= threshold).cast("int"))

    return wide.select("subject_id", "arm", label("stai_state").alias("responder_state"),
                       label("stai_trait").alias("responder_trait"))


def arm_change_means(changes: DataFrame, threshold: float = 7.0) -> DataFrame:
    """Per arm and score: count, mean and sample deviation of change, responder share.

    Null changes count for nothing, but an arm and score that has no others keeps its row.
    """
    return changes.groupBy("arm", "score").agg(
        F.count("change").alias("n"), F.avg("change").alias("mean_change"),
        F.stddev_samp("change").alias("sd_change"),
        F.avg((F.col("change") <= -threshold).cast("double")).alias("responder_share"))


def long_scores(visits: DataFrame, scores=VISIT_SCORES) -> DataFrame:
    """(subject_id, arm, time, score, value) for the non-null visit totals."""
    pairs = F.explode(F.array(*[
        F.struct(F.lit(s).alias("score"), F.col(s).cast("double").alias("value")) for s in scores]))
    return visits.select("subject_id", "arm", "time", pairs.alias("p")).select(
        "subject_id", "arm", "time", "p.score", "p.value").where(F.col("value").isNotNull())


def box_stats(values: DataFrame, group_cols, value_col: str = "value") -> DataFrame:
    """Quartiles (linear interpolation) and 1.5 IQR whiskers per group."""
    q = exact_quantiles(values, group_cols, value_col, [0.25, 0.5, 0.75])
    wide = q.groupBy(*group_cols).agg(
        F.first("n").alias("n"),
        F.max(F.when(F.col("prob_index") == 0, F.col("value"))).alias("q1"),
        F.max(F.when(F.col("prob_index") == 1, F.col("value"))).alias("median"),
        F.max(F.when(F.col("prob_index") == 2, F.col("value"))).alias("q3"))
    iqr = F.col("q3") - F.col("q1")
    fences = wide.select(*group_cols, "n", "q1", "median", "q3",
                         (F.col("q1") - 1.5 * iqr).alias("lo_f"), (F.col("q3") + 1.5 * iqr).alias("hi_f"))
    joined = values.select(*group_cols, F.col(value_col).alias("_v")).join(F.broadcast(fences), list(group_cols))
    return joined.groupBy(*group_cols, "n", "q1", "median", "q3").agg(
        F.min(F.when(F.col("_v") >= F.col("lo_f"), F.col("_v"))).alias("whisker_low"),
        F.max(F.when(F.col("_v") <= F.col("hi_f"), F.col("_v"))).alias("whisker_high"))


def pearson(x: str, y: str) -> F.Column:
    """Pearson correlation that is null for fewer than two rows or a constant input."""
    vx, vy = F.var_samp(x), F.var_samp(y)
    denom = F.when((vx > 0) & (vy > 0), F.sqrt(vx * vy))
    return F.try_divide(F.covar_samp(x, y), denom)
