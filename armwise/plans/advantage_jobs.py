"""The advantage study and the reports derived from it.

Every report below (predictions, PAI, fit report, moderation) starts from a study,
whose trial table and advantage table lie in the checkpoint folder: its parts
read stored results, and a lost executor recomputes from there.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from armwise.operators import advantage, gram, linear
from armwise.operators.learners import in_parallel
from armwise.operators.outcomes import ANXIETY_SCORES
from armwise.operators.trial_table import BaselineFeatures, baseline_features, trial_table
from armwise.session import cut_lineage, scratch_path
from armwise.sources.tables import read_table

VIF_THRESHOLD = 10.0
EXEMPT = ("baseline_composite",)


@dataclass
class Prepared:
    """The trial table, the features left after pruning, and the folds; what every outcome model starts from."""
    table: DataFrame
    features: list[str]
    kept: list[str]
    pruning: list[dict]
    outer: DataFrame
    inner: DataFrame


@dataclass
class Study:
    table: DataFrame
    kept: list[str]
    outer: DataFrame
    fit: advantage.AdvantageFit
    adv: DataFrame


def _tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    names = ("answers", "scale_items", "visits", "rosters", "visit_schedule", "profiles")
    return {n: read_table(spark, root, n) for n in names}


def trial(spark: SparkSession, root: str, scores: tuple[str, ...] = ANXIETY_SCORES,
          baseline: BaselineFeatures | None = None) -> tuple[DataFrame, list[str]]:
    t = _tables(spark, root)
    return trial_table(t["answers"], t["scale_items"], t["visits"], t["rosters"],
                       t["visit_schedule"], t["profiles"], scores, baseline)


def prepare(spark: SparkSession, root: str, vif_threshold: float | None = VIF_THRESHOLD,
            scores: tuple[str, ...] = ANXIETY_SCORES) -> Prepared:
    """Build the trial table, drop its collinear features and deal the folds."""
    table, features = trial(spark, root, scores)
    return pruned(cut_lineage(table), features, vif_threshold)


def pruned(table: DataFrame, features: list[str], vif_threshold: float | None) -> Prepared:
    """Drop the collinear features of a stored trial table and deal the folds."""
    model_cols = [*EXEMPT, *features]
    if vif_threshold is None:
        pruning = [{"feature": c, "dropped": False, "drop_order": None, "vif": None} for c in model_cols]
    else:
        pruning = gram.prune_collinear(gram.moments(table, model_cols), vif_threshold, EXEMPT)
    kept = [*EXEMPT, *(r["feature"] for r in pruning if not r["dropped"] and r["feature"] not in EXEMPT)]
    outer, inner = advantage.search_blocks(table)
    return Prepared(table, features, kept, pruning, cut_lineage(outer), inner)


def study(spark: SparkSession, root: str, vif_threshold: float | None = VIF_THRESHOLD,
          candidates: tuple[dict, ...] | None = None) -> Study:
    """Prepare, search every outcome model, and predict both arms' outcomes for every subject."""
    return fitted(prepare(spark, root, vif_threshold), candidates)


def fitted(p: Prepared, candidates: tuple[dict, ...] | None = None) -> Study:
    """The study of a prepared table, by default with the elastic-net candidates."""
    fit = advantage.fit_advantage(p.table, p.kept, list(candidates or linear.enet_candidates()), p.outer, p.inner)
    return Study(p.table, p.kept, p.outer, fit, cut_lineage(advantage.advantage_table(p.table, p.outer, fit)))


def build_trial_table(spark: SparkSession, root: str) -> DataFrame:
    """Per-subject modelling table: arm, code, baseline composite, outcome y and encoded features."""
    return trial(spark, root)[0]


def repeated_grid_search(spark: SparkSession, root: str) -> DataFrame:
    """Mean repeated-fold RMSE of every elastic-net candidate in every search, winner flagged."""
    return advantage.search_scores(study(spark, root).fit)


def elastic_net_outcome(spark: SparkSession, root: str) -> DataFrame:
    """Coefficients of the tuned elastic-net outcome models (per arm and training set)."""
    s = study(spark, root)
    coefs = advantage.coefficient_table(s.fit)
    best = spark.createDataFrame(
        [(a, t, r.best_params["alpha"], r.best_params["l1_ratio"], r.train_rmse)
         for (a, t), r in s.fit.searches.items()],
        "arm string, train_set int, alpha double, l1_ratio double, train_rmse double")
    return coefs.join(best, ["arm", "train_set"])


def factual_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Held-out prediction of each subject by its own arm's model from the other outer folds."""
    return study(spark, root).adv.select("subject_id", "arm", "outer_fold", "y", "pred_factual")


def counterfactual_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Prediction of each subject by the model fitted on the whole of the other arm."""
    return study(spark, root).adv.select(
        "subject_id", "arm", F.when(F.col("arm") == "treated", F.lit("control"))
        .otherwise(F.lit("treated")).alias("model_arm"), "y", "pred_counterfactual")


def advantage_index(spark: SparkSession, root: str) -> DataFrame:
    """PAI per subject and the recommended arm (treatment when PAI < 0)."""
    return study(spark, root).adv.select(
        "subject_id", "arm", "y", "pred_treated", "pred_control", "pai", "recommended")


def recommendation_summary(spark: SparkSession, root: str) -> DataFrame:
    """Mean outcome per arm and count and share per recommended arm."""
    return advantage.recommendation_summary(study(spark, root).adv)


def fit_report(spark: SparkSession, root: str) -> DataFrame:
    """Per arm: mean training, mean held-out and full-fit RMSE."""
    s = study(spark, root)
    return advantage.fit_report(s.adv, s.fit)


def moderation_test(spark: SparkSession, root: str) -> DataFrame:
    """OLS of y on baseline composite, PAI, arm and PAI x arm."""
    return advantage.moderation_test(study(spark, root).adv)


def moderation_bands(spark: SparkSession, root: str) -> DataFrame:
    """Fitted y with 95% band at 100 PAI values per arm."""
    return advantage.moderation_bands(study(spark, root).adv)


def write_results(spark: SparkSession, root: str, out_dir: str | None = None,
                  run_name: str = "elastic_net-anxiety-vif10", vif_threshold: float | None = VIF_THRESHOLD) -> DataFrame:
    """Write the advantage table, importance report and metrics of a study as CSV and JSON; list what was written.

    `out_dir` defaults to a new folder inside the checkpoint folder.
    """
    return write_study(study(spark, root, vif_threshold), out_dir or scratch_path(spark, "results"), run_name)


def metric_record(s: Study) -> DataFrame:
    """One row per arm: errors of its models, mean outcome, recommendations, and the moderation test's main term."""
    tests = advantage.moderation_test(s.adv).where("term = 'pai_x_treated'").select(
        F.col("estimate").alias("moderation"), F.col("p").alias("moderation_p"))
    return advantage.fit_report(s.adv, s.fit).join(advantage.recommendation_summary(s.adv), "arm").join(
        tests, F.lit(True), "left")


def write_study(s: Study, out_dir: str, run_name: str) -> DataFrame:
    """Write all results of a study to `out_dir`/`run_name`; one row per written output."""
    from armwise.plans.explain_jobs import importances
    spark, base = s.adv.sparkSession, f"{out_dir.rstrip('/')}/{run_name}"
    outputs = {
        "advantage": s.adv,
        "importance_report": importances(s),
        "moderation_test": advantage.moderation_test(s.adv),
        "coefficients": advantage.coefficient_table(s.fit),
        "metrics": metric_record(s),
    }
    written = []
    for name, df in outputs.items():
        df = cut_lineage(df)
        df.write.option("header", True).csv(f"{base}/{name}.csv")
        df.write.json(f"{base}/{name}.json")
        written += [(run_name, name, kind, f"{base}/{name}.{kind}", df.count()) for kind in ("csv", "json")]
    return spark.createDataFrame(written, "run string, output string, format string, path string, rows bigint")


def advantage_study(spark: SparkSession, root: str) -> DataFrame:
    """The whole study, with its results written to a new folder; returns the advantage table and that folder.

    The test of moderation goes with every row: how much the index changes the difference between arms, and its p.
    """
    s = study(spark, root)
    folder = scratch_path(spark, "study")
    write_study(s, folder, "study")
    test = next(r for r in advantage.moderation_test(s.adv).collect() if r["term"] == "pai_x_treated")
    return s.adv.select("*", F.lit(test["estimate"]).alias("moderation"), F.lit(test["p"]).alias("moderation_p"),
                        F.lit(folder).alias("results"))


#: Outcome scores of the sweep: both anxiety scales together, and each alone.
SCORE_SETS = {"anxiety": ("stai_state", "stai_trait"), "state": ("stai_state",), "trait": ("stai_trait",)}
#: Models of the sweep: least squares without a penalty, and the elastic-net search.
MODELS = {"ols": ({"model": "ols"},), "elastic_net": None}


def experiment_sweep(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Every linear model on every outcome, with and without pruning of collinear features; one result folder per run.

    Returns each run's metric record per arm, with the number of features it kept and its folder.
    """
    base = out_dir or scratch_path(spark, "sweep")

    t = _tables(spark, root)
    # The outcomes differ, but the answers are scored once for all of them.
    baseline = baseline_features(t["answers"], t["scale_items"], t["profiles"])

    def prepared(outcome: str) -> list[tuple]:
        table, features = trial(spark, root, SCORE_SETS[outcome], baseline)
        table = cut_lineage(table)
        starts = [(vif, pruned(table, features, vif)) for vif in (VIF_THRESHOLD, None)]
        return [(f"{model}-{outcome}-{'vif%g' % vif if vif else 'all'}", p, candidates)
                for vif, p in starts for model, candidates in MODELS.items()]

    def one(name: str, p: Prepared, candidates: tuple[dict, ...] | None) -> DataFrame:
        s = fitted(p, candidates)
        record = cut_lineage(metric_record(s))
        s.adv.write.parquet(f"{base}/{name}/advantage")
        record.write.json(f"{base}/{name}/metrics")
        return record.select(F.lit(name).alias("run"), "*", F.lit(len(p.kept)).alias("n_features"),
                             F.lit(f"{base}/{name}").alias("folder"))

    starts = in_parallel([lambda o=o: prepared(o) for o in SCORE_SETS], 3)
    return reduce(DataFrame.unionByName, in_parallel([lambda r=r: one(*r) for runs in starts for r in runs], 4))
