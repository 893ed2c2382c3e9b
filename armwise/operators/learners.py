"""MLlib learners for the responder labels: searches, held-out predictions and importances.

Every learner is a `pyspark.ml` estimator trained on a distributed
DataFrame.  A search fits every candidate of a caller-given grid on the
folds taken from a fold column (portable hash folds, so the split is the
same in any engine), scored by exact ROC AUC (`numBins=0`) for classifiers
or RMSE for regressors, with every (fold, candidate) fit submitted
concurrently; the best mean fold score wins, the first candidate on ties,
and the winner is refitted on all rows.  Class-balanced weights
(rows / (classes x class rows)) enter through `weightCol`.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import Estimator, Pipeline
from pyspark.ml.classification import GBTClassifier, RandomForestClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator, MulticlassClassificationEvaluator, RegressionEvaluator
from pyspark.ml.feature import Imputer, StandardScaler, VectorAssembler
from pyspark.ml.tuning import ParamGridBuilder
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from armwise.operators.gram import complete_rows

# Presets the responder analysis settled on, one per model and target.
FOREST_PRESETS = {"state": {"numTrees": 50, "maxDepth": 10}, "trait": {"numTrees": 150, "maxDepth": 5}}
BOOSTED_PRESETS = {"state": {"maxDepth": 5, "stepSize": 0.05, "maxIter": 100},
                   "trait": {"maxDepth": 5, "stepSize": 0.05, "maxIter": 100}}

# Independent fits submitted at once; each is a Spark job over the cluster.
FIT_THREADS = 8


def in_parallel(tasks: Sequence[Callable], threads: int = FIT_THREADS) -> list:
    """Run independent fitting tasks concurrently from the driver; results in task order.

    Each task submits its own Spark jobs; running them together lets small
    jobs share the executors instead of waiting for each other.
    """
    tasks = list(tasks)
    if len(tasks) <= 1:
        return [t() for t in tasks]
    with ThreadPoolExecutor(max_workers=min(threads, len(tasks))) as pool:
        return list(pool.map(lambda t: t(), tasks))


def assemble(df: DataFrame, features: Sequence[str], out: str = "features") -> DataFrame:
    """Rows complete in `features`, with the MLlib feature vector added."""
    return VectorAssembler(inputCols=list(features), outputCol=out).transform(complete_rows(df, features))


def on_features(est: Estimator, features: Sequence[str], scaled: bool = False) -> Pipeline:
    """`est` behind the steps that make its feature vector, all fitted on the training rows alone.

    A missing feature takes the mean of the training rows, so every row gets a prediction.  With `scaled`, features
    are standardized too, which trees don't need.  Training rows must hold at least one value of every feature.
    """
    filled = [f"{c}_filled" for c in features]
    steps = [Imputer(inputCols=list(features), outputCols=filled),
             VectorAssembler(inputCols=filled, outputCol="unscaled" if scaled else "features")]
    if scaled:
        steps.append(StandardScaler(inputCol="unscaled", outputCol="features", withMean=True))
    return Pipeline(stages=[*steps, est])


def with_balanced_weights(df: DataFrame, label: str, weight: str = "weight") -> DataFrame:
    """Add rows / (classes x rows of the row's class) from one small class-count aggregate."""
    w = Window.partitionBy()
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("_class_rows")).select(
        label, (F.sum("_class_rows").over(w) / (F.count(F.lit(1)).over(w) * F.col("_class_rows")))
        .alias(weight))
    return df.join(F.broadcast(counts), label)


def make_estimator(kind: str, label: str = "label", weight: str | None = "weight", seed: int = 67) -> Estimator:
    common = {"featuresCol": "features", "labelCol": label}
    weighting = {"weightCol": weight} if weight else {}
    if kind == "forest":
        return RandomForestClassifier(**common, **weighting, seed=seed)
    if kind == "boosted":
        return GBTClassifier(**common, **weighting, seed=seed)
    raise ValueError(f"unknown learner {kind}")


def param_maps(est: Estimator, grid: dict) -> list:
    """All combinations of `grid` as parameters of `est`, or of the last step of a pipeline."""
    learner = est.getStages()[-1] if isinstance(est, Pipeline) else est
    builder = ParamGridBuilder()
    for name, values in grid.items():
        builder = builder.addGrid(learner.getParam(name), list(values))
    return builder.build()


def evaluator(task: str, label: str = "label", score: str = "auc"):
    """Scores classifiers by exact `auc`, by `f1` of class 1 or by `accuracy`, and regressors by RMSE."""
    if task != "classification":
        return RegressionEvaluator(labelCol=label, predictionCol="prediction", metricName="rmse")
    if score == "auc":
        return BinaryClassificationEvaluator(labelCol=label, rawPredictionCol="rawPrediction",
                                             metricName="areaUnderROC", numBins=0)
    name = {"f1": "fMeasureByLabel", "accuracy": "accuracy"}[score]
    return MulticlassClassificationEvaluator(labelCol=label, metricName=name, metricLabel=1.0)


def grid_search(df: DataFrame, est: Estimator, grid: dict, task: str, fold_col: str = "fold",
                label: str = "label", threads: int = FIT_THREADS, score_by: str = "auc"):
    """Search `grid` over the folds of `fold_col`; returns (refitted best model, score rows).

    Every (fold, candidate) fit is an independent Spark job and they are
    submitted concurrently.  A candidate's score is the unweighted mean of
    its fold scores (`score_by` for classification, RMSE for regression); the
    best wins, the first candidate on ties, and is refitted on all rows.
    Score rows are (candidate, params as text, mean score, is best).
    """
    maps = param_maps(est, grid)
    k = int(df.agg(F.max(fold_col)).first()[0]) + 1
    ev = evaluator(task, label, score_by)

    def score(f: int, i: int) -> float:
        model = est.fit(df.where(F.col(fold_col) != f), maps[i])
        return float(ev.evaluate(model.transform(df.where(F.col(fold_col) == f))))

    pairs = [(f, i) for f in range(k) for i in range(len(maps))]
    values = in_parallel([lambda f=f, i=i: score(f, i) for f, i in pairs], threads)
    per = [[v for (f, i), v in zip(pairs, values) if i == c] for c in range(len(maps))]
    metrics = [sum(v) / len(v) for v in per]
    best = max(range(len(metrics)), key=lambda i: (metrics[i], -i)) if task == "classification" \
        else min(range(len(metrics)), key=lambda i: (metrics[i], i))
    model = est.fit(df, maps[best])
    rows = []
    for i, (pm, value) in enumerate(zip(maps, metrics)):
        text = ", ".join(f"{p.name}={v}" for p, v in sorted(pm.items(), key=lambda kv: kv[0].name))
        rows.append((i, text, float(value), i == best))
    return model, rows


def fold_models(df: DataFrame, est: Estimator, fold_col: str = "fold") -> list:
    """The model of each fold (fitted on the other folds), in fold order."""
    k = int(df.agg(F.max(fold_col)).first()[0]) + 1
    return in_parallel([lambda f=f: est.fit(df.where(F.col(fold_col) != f)) for f in range(k)])
