"""The Personalized Advantage Index: who does better under which arm.

Within each arm, subjects are split into three outer folds.  For every outer
fold, a repeated three-fold search over the other two folds picks the
outcome model, which is refitted on them and predicts the held-out fold
(the factual prediction).  A second search over the whole of each arm gives
a model that predicts every subject of the other arm (the counterfactual
prediction).  PAI = predicted outcome under treatment minus predicted
outcome under control; lower outcomes are better, so treatment is
recommended when PAI < 0 and control otherwise (PAI = 0 goes to control).

All searches of a study share one aggregation over the rows: the moments of
the (arm, training set, repeat, inner fold) blocks are all that the searches
read.  A subject is in one block for each training set it belongs to (the
whole arm, and each outer fold it is not in) and repeat; its row is read once
with the list of its blocks, and only the keys are copied to deal the folds.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from armwise.functions.hashing import portable_hash
from armwise.functions.stats import t_quantile, t_two_sided_p
from armwise.operators import linear
from armwise.operators.folds import hash_folds, repeat_seeds
from armwise.operators.gram import ols
from armwise.operators.ranking import hash_buckets, rank_in_buckets
from armwise.session import cut_lineage

ARMS = ("treated", "control")
WHOLE_ARM = -1
# A block's number holds its arm, training set, repeat and inner fold as digits to this base.
BLOCK_BASE = 100
# Tasks that deal the inner folds.  The keys are few bytes but have 30 hashes each, so their size is no measure.
FOLD_TASKS = 32
# Tasks that the repeats of all searches are dealt to.
SEARCH_TASKS = 64


@dataclass
class SearchResult:
    arm: str
    train_set: int
    candidates: list[dict]
    scores: list[tuple]
    best: int
    fit: linear.LinearFit
    train_rmse: float

    @property
    def best_params(self) -> dict:
        return self.candidates[self.best]


@dataclass
class AdvantageFit:
    features: list[str]
    searches: dict[tuple[str, int], SearchResult] = field(default_factory=dict)


def search_blocks(table: DataFrame, key: str = "subject_id", outer_k: int = 3, outer_seed: int = 67,
                  inner_k: int = 3, repeats: int = 10) -> tuple[DataFrame, DataFrame]:
    """Outer folds (key, arm, outer) and inner blocks (key, arm, train_set, repeat, inner).

    Outer folds are shuffled folds within each arm.  Each row joins the
    training set of every outer fold it is not in, and the whole-arm set
    (train_set = -1); within each (arm, train_set, repeat) rows are ranked
    by a seeded hash and dealt into `inner_k` folds.
    """
    outer = hash_folds(table.select(key, "arm"), key, ["arm"], outer_k, outer_seed, fold_col="outer")
    sets = F.filter(F.array(*[F.lit(o) for o in range(WHOLE_ARM, outer_k)]), lambda o: o != F.col("outer"))
    seeds = F.array(*[F.lit(s) for s in repeat_seeds(repeats)])
    copies = outer.repartition(FOLD_TASKS, key).select(key, "arm", F.explode(sets).alias("train_set")).select(
        "*", F.posexplode(seeds).alias("repeat", "_seed"))
    tag = F.concat_ws(":", F.col("_seed").cast("string"), F.col("train_set").cast("string"))
    hashed = copies.withColumn("_ih", portable_hash(tag, F.col(key)))
    groups = ["arm", "train_set", "repeat"]
    ranked = rank_in_buckets(hash_buckets(hashed, "_ih"), groups, ["_ih", key], "_ir", FOLD_TASKS)
    inner = ranked.select(key, "arm", "train_set", "repeat",
                          ((F.col("_ir") - 1) % inner_k).cast("int").alias("inner"))
    return outer, inner


SCORE_SCHEMA = ("arm string, train_set int, s_cand array<int>, s_rep array<int>, s_fold array<int>, "
                "s_train array<double>, s_valid array<double>")
FIT_SCHEMA = ("arm string, train_set int, intercept double, coef array<double>, center array<double>, "
              "scale array<double>, train_rmse double")


def _blocks_of(pdf, q: int) -> dict[tuple, linear.Moments]:
    return {(int(r), int(f)): linear.Moments(int(n), np.asarray(mu, dtype=float), np.asarray(c, dtype=float).reshape(q, q))
            for r, f, n, mu, c in zip(pdf["repeat"], pdf["inner"], pdf["_n"], pdf["_mean"], pdf["_cov"])}


def _score_repeat(features: list[str], candidates: list[dict]):
    """Score every candidate on the folds of one repeat of a search."""
    import pandas as pd

    def run(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        scores, _ = linear.search_from_blocks(_blocks_of(pdf, len(features) + 1), features, candidates)
        return pd.DataFrame([[key[0], int(key[1]), *map(list, zip(*scores))]], columns=[
            "arm", "train_set", "s_cand", "s_rep", "s_fold", "s_train", "s_valid"])
    return run


def _fit_winner(features: list[str], winners: dict[tuple[str, int], dict]):
    """Fit a search's winner on its whole training set, given as the folds of one repeat."""
    import pandas as pd

    def run(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        whole = linear.merge_all([m for _, m in sorted(_blocks_of(pdf, len(features) + 1).items())])
        fit = linear.fit_candidates(whole, features, [winners[key[0], int(key[1])]])[0]
        return pd.DataFrame([{
            "arm": key[0], "train_set": int(key[1]), "intercept": fit.intercept, "coef": fit.coef.tolist(),
            "center": fit.center.tolist(), "scale": fit.scale.tolist(),
            "train_rmse": float(np.sqrt(linear.mse_on(whole, fit)))}])
    return run


def fit_advantage(table: DataFrame, features: Sequence[str], candidates: Sequence[dict],
                  outer: DataFrame, inner: DataFrame, key: str = "subject_id") -> AdvantageFit:
    """Run every search of the study from one grouped moment aggregation.

    Each repeat of an (arm, training set) search is scored as one group of its
    moment blocks (applyInPandas), so the repeats run in parallel on the
    executors; only the score table and each winner's coefficients return to
    the driver.
    """
    features, candidates = list(features), list(candidates)
    parts = (F.array_position(F.array(*map(F.lit, ARMS)), F.col("arm")), F.col("train_set") - WHOLE_ARM, F.col("repeat"),
             F.col("inner"))
    number = reduce(lambda n, part: n * BLOCK_BASE + part, parts)
    member = inner.groupBy(key).agg(F.collect_list(number.cast("int")).alias("_blocks"))
    moments = linear.shared_moments(table.select(key, *features, "y").join(member, key), "_blocks", features, "y")
    arm, train_set, repeat, fold = (F.floor(F.col("_group") / BLOCK_BASE**i).cast("int") % BLOCK_BASE for i in (3, 2, 1, 0))
    blocks = moments.select(F.element_at(F.array(*map(F.lit, ARMS)), arm).alias("arm"),
                            (train_set + WHOLE_ARM).alias("train_set"), repeat.alias("repeat"), fold.alias("inner"),
                            "_n", "_mean", "_cov")
    blocks = cut_lineage(blocks)
    # The input is tiny (one row per block), so adaptive execution would pack
    # every repeat into one task; an explicit partition count keeps them
    # apart (a count given by the caller is never coalesced).
    repeats = ["arm", "train_set", "repeat"]
    spread = blocks.repartition(SEARCH_TASKS, *repeats)
    scores: dict[tuple[str, int], list[tuple]] = {}
    scored = spread.groupBy(*repeats).applyInPandas(_score_repeat(features, candidates), SCORE_SCHEMA).collect()
    for r in sorted(scored, key=lambda r: (r["arm"], r["train_set"], r["s_rep"][0])):
        scores.setdefault((r["arm"], r["train_set"]), []).extend(
            zip(r["s_cand"], r["s_rep"], r["s_fold"], r["s_train"], r["s_valid"]))
    best = {search: linear.best_candidate(s, len(candidates)) for search, s in scores.items()}
    winners = {search: candidates[i] for search, i in best.items()}
    fits = blocks.where(F.col("repeat") == 0).groupBy("arm", "train_set").applyInPandas(
        _fit_winner(features, winners), FIT_SCHEMA)
    result = AdvantageFit(features)
    for r in sorted(fits.collect(), key=lambda r: (r["arm"], r["train_set"])):
        search = r["arm"], r["train_set"]
        fit = linear.LinearFit(tuple(features), float(r["intercept"]), np.asarray(r["coef"], dtype=float),
                               np.asarray(r["center"], dtype=float), np.asarray(r["scale"], dtype=float))
        result.searches[search] = SearchResult(*search, candidates, scores[search], best[search], fit, float(r["train_rmse"]))
    return result


def _case(branches: list[tuple[F.Column, F.Column]]) -> F.Column:
    expr = None
    for cond, value in branches:
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    return expr


def advantage_table(table: DataFrame, outer: DataFrame, fit: AdvantageFit, key: str = "subject_id") -> DataFrame:
    """Per subject: factual and counterfactual predictions, PAI and the recommended arm."""
    rows = table.join(outer.select(key, "outer"), key)
    arm, out = F.col("arm"), F.col("outer")
    factual = _case([((arm == s.arm) & (out == s.train_set), s.fit.predict())
                     for s in fit.searches.values() if s.train_set != WHOLE_ARM])
    other = {"treated": "control", "control": "treated"}
    counter = _case([(arm == other[s.arm], s.fit.predict())
                     for s in fit.searches.values() if s.train_set == WHOLE_ARM])
    with_preds = rows.select(key, "arm", "arm_code", "outer", "y", "baseline_composite",
                             factual.alias("pred_factual"), counter.alias("pred_counterfactual"))
    treated = arm == "treated"
    pred_t = F.when(treated, F.col("pred_factual")).otherwise(F.col("pred_counterfactual"))
    pred_c = F.when(treated, F.col("pred_counterfactual")).otherwise(F.col("pred_factual"))
    pai = pred_t - pred_c
    return with_preds.select(
        key, "arm", "arm_code", F.col("outer").alias("outer_fold"), "y", "baseline_composite",
        "pred_factual", "pred_counterfactual", pred_t.alias("pred_treated"),
        pred_c.alias("pred_control"), pai.alias("pai"),
        F.when(pai < 0, F.lit("treated")).otherwise(F.lit("control")).alias("recommended"))


def recommendation_summary(adv: DataFrame) -> DataFrame:
    """Per observed arm: subjects, mean outcome, and count and share per recommended arm."""
    n = F.count(F.lit(1))
    return adv.groupBy("arm").agg(
        n.alias("n_subjects"), F.avg("y").alias("mean_y"),
        F.count_if(F.col("recommended") == "treated").alias("n_recommend_treated"),
        F.count_if(F.col("recommended") == "control").alias("n_recommend_control"),
    ).select("*", (F.col("n_recommend_treated") / F.col("n_subjects")).alias("share_recommend_treated"),
             (F.col("n_recommend_control") / F.col("n_subjects")).alias("share_recommend_control"))


def fit_report(adv: DataFrame, fit: AdvantageFit) -> DataFrame:
    """Per arm: mean training RMSE, mean held-out RMSE over outer folds, full-fit RMSE (4 places)."""
    spark = adv.sparkSession
    held = {(r["arm"], r["outer_fold"]): r["rmse"] for r in adv.groupBy("arm", "outer_fold").agg(
        F.sqrt(F.avg(F.pow(F.col("y") - F.col("pred_factual"), 2))).alias("rmse")).collect()}
    out = []
    for arm in ARMS:
        folds = [s for (a, t), s in fit.searches.items() if a == arm and t != WHOLE_ARM]
        whole = fit.searches.get((arm, WHOLE_ARM))
        if not folds or whole is None:
            continue
        train = float(np.mean([s.train_rmse for s in folds]))
        valid = float(np.mean([held[(arm, s.train_set)] for s in folds if (arm, s.train_set) in held]))
        out.append((arm, round(train, 4), round(valid, 4), round(whole.train_rmse, 4), len(folds)))
    return spark.createDataFrame(out, "arm string, mean_train_rmse double, mean_heldout_rmse double, "
                                      "full_fit_rmse double, n_outer_folds int")


MODERATION_TERMS = ("baseline_composite", "pai", "treated", "pai_x_treated")


def _moderation_rows(adv: DataFrame) -> DataFrame:
    treated = F.when(F.col("arm") == "treated", 1.0).otherwise(0.0)
    return adv.select("y", "baseline_composite", "pai", treated.alias("treated")).withColumn(
        "pai_x_treated", F.col("pai") * F.col("treated"))


def moderation_fit(adv: DataFrame) -> dict:
    return ols(_moderation_rows(adv), "y", list(MODERATION_TERMS))


def moderation_test(adv: DataFrame) -> DataFrame:
    """OLS of y on baseline composite, PAI, arm (control = 0) and PAI x arm."""
    fit = moderation_fit(adv)
    rows = []
    for term, est, se in zip(fit["terms"], fit["coef"], fit["se"]):
        t = est / se if se > 0 else float("nan")
        rows.append((term, est, se, t, t_two_sided_p(t, fit["df_resid"]), int(fit["n"]), fit["r2"]))
    return adv.sparkSession.createDataFrame(
        rows, "term string, estimate double, std_error double, t double, p double, n bigint, r2 double")


def moderation_bands(adv: DataFrame, points: int = 100, level: float = 0.95) -> DataFrame:
    """Fitted y with its confidence band at evenly spaced PAI values per arm, mean baseline."""
    fit = moderation_fit(adv)
    stats = adv.agg(F.min("pai").alias("lo"), F.max("pai").alias("hi"),
                    F.avg("baseline_composite").alias("mb")).first()
    tq = t_quantile(0.5 + level / 2, fit["df_resid"])
    beta = np.array(fit["coef"])
    rows = []
    for arm, treated in (("control", 0.0), ("treated", 1.0)):
        for i, pai in enumerate(np.linspace(stats["lo"], stats["hi"], points)):
            x = np.array([1.0, stats["mb"], pai, treated, pai * treated])
            mean = float(x @ beta)
            se = float(np.sqrt(max(x @ fit["cov"] @ x, 0.0)))
            rows.append((arm, i, float(pai), mean, se, mean - tq * se, mean + tq * se))
    return adv.sparkSession.createDataFrame(
        rows, "arm string, point int, pai double, fitted double, std_error double, lower double, upper double")


def search_scores(fit: AdvantageFit) -> DataFrame:
    """Mean fold RMSE of every candidate in every search, with the winner flagged."""
    rows = []
    for (arm, train_set), s in sorted(fit.searches.items()):
        per = {}
        for ci, _, _, tr, va in s.scores:
            per.setdefault(ci, []).append((tr, va))
        for ci, vals in per.items():
            p = s.candidates[ci]
            rows.append((arm, train_set, ci, p.get("alpha"), p.get("l1_ratio"),
                         float(np.mean([v for _, v in vals])), float(np.mean([t for t, _ in vals])),
                         len(vals), ci == s.best))
    return _spark_of(fit).createDataFrame(
        rows, "arm string, train_set int, candidate int, alpha double, l1_ratio double, "
              "mean_valid_rmse double, mean_train_rmse double, n_folds int, best boolean")


def coefficient_table(fit: AdvantageFit) -> DataFrame:
    """Raw-scale coefficients of every refitted model."""
    rows = []
    for (arm, train_set), s in sorted(fit.searches.items()):
        rows.append((arm, train_set, "intercept", s.fit.intercept, None))
        for f, b, w in zip(s.fit.features, s.fit.coef, s.fit.scaled_coef):
            rows.append((arm, train_set, f, float(b), float(w)))
    return _spark_of(fit).createDataFrame(
        rows, "arm string, train_set int, term string, coef double, scaled_coef double")


def _spark_of(fit: AdvantageFit):
    from pyspark.sql import SparkSession
    return SparkSession.getActiveSession()
