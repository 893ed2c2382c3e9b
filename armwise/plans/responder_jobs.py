"""Responder classification with MLlib learners.

Responder jobs read the modelling matrix (`feature_rows`); the label is
`responder_state` or `responder_trait`.  A missing feature takes its mean
over the training rows, folds are stratified portable-hash folds, and
classifiers are weighted to balance the classes.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from armwise.operators import folds, learners, metrics, pruning, tree_models
from armwise.session import cut_lineage, scratch_path
from armwise.sources.tables import FEATURE_COLUMNS, read_features

TARGETS = ("state", "trait")
N_FOLDS = 5
FOLD_SEED = "1"
OUTER_SEED = "31"
CALIBRATION_BINS = {"forest": 20, "boosted": 10}
PRESETS = {"forest": learners.FOREST_PRESETS, "boosted": learners.BOOSTED_PRESETS}


def prepared(spark: SparkSession, root: str, target: str = "state", seed: str = FOLD_SEED,
             k: int = N_FOLDS) -> DataFrame:
    """All modelling rows with label, balanced weight and stratified fold."""
    rows = read_features(spark, root).withColumn("label", F.col(f"responder_{target}").cast("double"))
    rows = folds.hash_folds(rows, "row_no", ["label"], k, seed)
    # Learners pass over their input many times; materialize it once.
    return cut_lineage(learners.with_balanced_weights(rows, "label"))


def _preset(kind: str, target: str, weighted: bool = True, scaled: bool = False):
    est = learners.make_estimator(kind, weight="weight" if weighted else None)
    est = est.copy({est.getParam(n): v for n, v in PRESETS[kind][target].items()})
    return learners.on_features(est, FEATURE_COLUMNS, scaled)


def fold_fits(spark: SparkSession, root: str, kind: str, target: str = "state") -> tuple[DataFrame, list]:
    """Held-out predictions of every row and each fold model's feature importances.

    Each fold's preset model is fitted once on the other folds, and the held-out
    predictions are written to the checkpoint folder.
    """
    data = prepared(spark, root, target)
    models = learners.fold_models(data, _preset(kind, target))
    parts = [m.transform(data.where(F.col("fold") == f)) for f, m in enumerate(models)]
    preds = parts[0]
    for p in parts[1:]:
        preds = preds.unionByName(p)
    preds = cut_lineage(preds.select(
        F.lit(kind).alias("model"), F.lit(target).alias("target"), "row_no", "fold",
        F.col("label").cast("int").alias("label"), vector_to_array("probability")[1].alias("prob"),
        F.col("prediction").cast("int").alias("predicted")))
    return preds, [m.stages[-1].featureImportances.toArray() for m in models]


def _held_out(spark: SparkSession, root: str, kind: str, target: str) -> DataFrame:
    return fold_fits(spark, root, kind, target)[0]


def cross_val_predict(spark: SparkSession, root: str) -> DataFrame:
    """Held-out class-1 probability of every row from the preset forest and boosted models."""
    forest, boosted = learners.in_parallel([lambda k=k: _held_out(spark, root, k, "state")
                                            for k in ("forest", "boosted")])
    return forest.unionByName(boosted)


def calibration_bins(spark: SparkSession, root: str) -> DataFrame:
    """Uniform right-closed probability bins over pooled held-out rows (20 forest, 10 boosted)."""
    preds = cross_val_predict(spark, root)
    parts = [metrics.calibration_bins(preds.where(F.col("model") == m), ["model", "target"], "label", "prob", b)
             for m, b in CALIBRATION_BINS.items()]
    return parts[0].unionByName(parts[1])


def fold_auc(spark: SparkSession, root: str) -> DataFrame:
    preds = cross_val_predict(spark, root)
    return metrics.roc_auc(preds, ["model", "target", "fold"], "label", "prob")


def tree_importances(spark: SparkSession, root: str, target: str = "state") -> DataFrame:
    """Normalized impurity importance of each feature per fold, forest and boosted presets."""
    rows = []
    fits = learners.in_parallel([lambda kind=kind: fold_fits(spark, root, kind, target)
                                 for kind in ("forest", "boosted")])
    for kind, (_, importances) in zip(("forest", "boosted"), fits):
        for f, imp in enumerate(importances):
            rows += [(kind, target, f, name, float(v)) for name, v in zip(FEATURE_COLUMNS, imp)]
    return spark.createDataFrame(rows, "model string, target string, fold int, feature string, importance double")


def sum_importances(spark: SparkSession, root: str, top: int = 10) -> DataFrame:
    """Sum of each feature's fold importances, ranked; the top `top` per model."""
    per = tree_importances(spark, root).groupBy("model", "target", "feature").agg(
        F.sum("importance").alias("sum_importance"))
    from pyspark.sql.window import Window
    w = Window.partitionBy("model", "target").orderBy(F.desc("sum_importance"), "feature")
    return per.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)


def top_features(spark: SparkSession, root: str) -> DataFrame:
    """Top 10 features by summed forest importance, the name breaking ties."""
    return sum_importances(spark, root).where(F.col("model") == "forest").select("rank", "feature", "sum_importance")


def importance_spread(spark: SparkSession, root: str, target: str = "state") -> DataFrame:
    """Population deviation of each feature's importance across the trees of the full forest."""
    data = prepared(spark, root, target)
    model = _preset("forest", target).fit(data).stages[-1]
    per_tree =np.array([t.featureImportances.toArray() for t in model.trees])
    rows = [(name, float(per_tree[:, j].mean()), float(per_tree[:, j].std()), len(per_tree))
            for j, name in enumerate(FEATURE_COLUMNS)]
    return spark.createDataFrame(rows, "feature string, mean_importance double, sd_importance double, n_trees int")


def batch_score(spark: SparkSession, root: str, target: str = "state", model: PipelineModel | None = None) -> DataFrame:
    """Score every modelling row with a fitted pipeline: predicted label and class-1 probability.

    The pipeline makes its own feature vector, as `learners.on_features` builds it with `scaled`.  Without one from
    the caller, the preset forest is fitted on all rows first.
    """
    if model is None:
        model = _preset("forest", target, scaled=True).fit(prepared(spark, root, target))
    rows = read_features(spark, root).withColumn("label", F.col(f"responder_{target}").cast("int"))
    return model.transform(rows).select(
        "row_no", "label", F.col("prediction").cast("int").alias("predicted"),
        vector_to_array("probability")[1].alias("prob"))


def supervised_learning_curve(spark: SparkSession, root: str, target: str = "state") -> DataFrame:
    """Accuracy of the preset forest trained on as many rows as each few-shot run has examples.

    For every shot count n and seed of the few-shot sweep, the n rows with
    the smallest portable hash H(seed, row_no) (ties by row_no) form the
    training set, drawn without replacement, and every other row is the
    test set.  The runs are fitted concurrently.  Per shot count:
    runs, mean and sample deviation of accuracy, and mean training and test
    sizes.
    """
    from armwise.functions.hashing import portable_hash
    from armwise.operators.fewshot import SEEDS, SHOT_COUNTS
    from armwise.operators.ranking import hash_buckets, rank_in_buckets
    rows = read_features(spark, root).withColumn("label", F.col(f"responder_{target}").cast("double"))
    seeds = F.array(*[F.lit(int(x)) for x in SEEDS])
    keyed = rows.select("row_no", "label", *FEATURE_COLUMNS, F.explode(seeds).alias("seed")).withColumn(
        "_h", portable_hash(F.col("seed").cast("string"), F.col("row_no")))
    ranked = cut_lineage(rank_in_buckets(hash_buckets(keyed, "_h"), ["seed"], ["_h", "row_no"], "draw_rank"))

    def one(n: int, seed: int) -> tuple:
        run = ranked.where(F.col("seed") == seed)
        model = _preset("forest", target, weighted=False).fit(run.where(F.col("draw_rank") <= n))
        scored = model.transform(run.where(F.col("draw_rank") > n))
        r = scored.agg(F.count(F.lit(1)).alias("n"),
                       F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("acc")).first()
        return (n, seed, n, int(r["n"]), None if r["acc"] is None else float(r["acc"]))

    runs = learners.in_parallel([lambda n=n, sd=sd: one(n, sd) for n in SHOT_COUNTS for sd in SEEDS])
    per_run = spark.createDataFrame(runs, "n_shots int, seed int, n_train int, n_test int, accuracy double")
    return per_run.groupBy("n_shots").agg(
        F.count(F.lit(1)).alias("runs"), F.bround(F.avg("accuracy"), 4).alias("accuracy_mean"),
        F.bround(F.stddev_samp("accuracy"), 4).alias("accuracy_sd"),
        F.avg("n_train").alias("n_train"), F.avg("n_test").alias("n_test")).orderBy("n_shots")


# Pruning alpha the responder analysis settled on for the state forest.
PRUNING_ALPHA = {"state": 0.13176, "trait": 0.08819}


def prune_trees(spark: SparkSession, root: str, target: str = "state") -> DataFrame:
    """Every row's prediction by a class-balanced tree before and after pruning at the preset alpha.

    The tree is grown by MLlib on the weighted rows; its pruning path and the pruned node table come from
    `operators.pruning`.  Columns also tell the leaves before and after, and the steps that pruning took.
    """
    data = prepared(spark, root, target)
    tree = DecisionTreeClassifier(featuresCol="features", labelCol="label", weightCol="weight",
                                  maxDepth=learners.FOREST_PRESETS[target]["maxDepth"], seed=67)
    model = learners.on_features(tree, FEATURE_COLUMNS).fit(data)
    nodes = cut_lineage(tree_models.class_values(pruning.node_table(spark, model.stages[-1], scratch_path(spark, "tree"))))
    alpha = PRUNING_ALPHA[target]
    path = pruning.prune_at(pruning.pruning_path(nodes), alpha).toPandas()
    filled, names = model.stages[0].transform(data), [f"{c}_filled" for c in FEATURE_COLUMNS]
    whole = tree_models.score(filled, tree_models.leaves(nodes.toPandas()), names, ["row_no", "label", *names])
    cut = tree_models.leaves(pruning.pruned(nodes, alpha).toPandas())
    scored = tree_models.score(whole.withColumnRenamed("score", "prob_full"), cut, names, ["row_no", "label", "prob_full"])
    return scored.select(F.lit(target).alias("target"), "row_no", F.col("label").cast("int").alias("label"), "prob_full",
                         F.col("score").alias("prob_pruned"), F.lit(float(alpha)).alias("ccp_alpha"),
                         F.lit(int(path["n_leaves"].max())).alias("n_leaves_full"), F.lit(len(cut)).alias("n_leaves_pruned"),
                         F.lit(int(path[path["chosen"]]["step"].max())).alias("steps"))


def tree_shap(spark: SparkSession, root: str, target: str = "state") -> DataFrame:
    """Path-dependent attributions of the preset forest and boosted trees on held-out rows.

    A forest's explain its class-1 probability, boosted trees' their log-odds.  With the base value, a row's
    attributions sum to the output of the fold model that hasn't seen it.
    """
    data = prepared(spark, root, target)
    names = [f"{c}_filled" for c in FEATURE_COLUMNS]

    def one(kind: str, fold: int) -> DataFrame:
        model = _preset(kind, target).fit(data.where(F.col("fold") != fold))
        trees = model.stages[-1]
        nodes = pruning.node_table(spark, trees, scratch_path(spark, kind))
        # MLlib's boosted trees sum to half the log-odds.
        weights = [2.0 * w for w in trees.treeWeights] if kind == "boosted" else None
        values = tree_models.regression_values if kind == "boosted" else tree_models.class_values
        held = model.stages[0].transform(data.where(F.col("fold") == fold))
        found = tree_models.tree_shap(held, tree_models.leaves(values(nodes).toPandas(), weights), names, ["row_no", "fold"])
        return found.select(F.lit(kind).alias("model"), "row_no", "fold", F.regexp_replace("feature", "_filled$", "")
                            .alias("feature"), "value", "shap", "base_value")

    return reduce(DataFrame.unionByName, learners.in_parallel(
        [lambda k=k, f=f: one(k, f) for k in ("forest", "boosted") for f in range(N_FOLDS)]))
