"""Standardization with training-fold statistics.

For a row held out in fold f, a feature is centred and scaled by the mean and
population deviation of the other folds.  Per-fold moments (count, mean,
centred sum of squares) come from one aggregation; the statistics of "all
folds but f" are obtained by removing fold f from the pooled moments, so the
data is scanned once whatever the number of folds.  A zero deviation is
replaced by 1, as a constant column carries no scale.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def long_features(df: DataFrame, key: str, features: Sequence[str], extra: Sequence[str] = ()) -> DataFrame:
    """(key, *extra, feature, value) with one row per feature."""
    pairs = F.explode(F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value"))
                                for f in features]))
    return df.select(key, *extra, pairs.alias("p")).select(key, *extra, "p.feature", "p.value")


def leave_fold_out_moments(long: DataFrame, fold_col: str = "fold") -> DataFrame:
    """(fold, feature, m, s): mean and population deviation over the other folds."""
    vals = long.where(F.col("value").isNotNull())
    per = vals.groupBy(fold_col, "feature").agg(
        F.count(F.lit(1)).cast("double").alias("nf"), F.avg("value").alias("mf"),
        (F.var_pop("value") * F.count(F.lit(1))).alias("m2f"), F.min("value").alias("lo"), F.max("value").alias("hi"))
    # A column that is constant over the other folds has exactly that mean, and no scale.
    held = per.select(F.col(fold_col).alias("_held"), "feature")
    flat = held.join(per, "feature").where(F.col("_held") != F.col(fold_col)).groupBy(
        F.col("_held").alias(fold_col), "feature").agg(F.min("lo").alias("lo"), F.max("hi").alias("hi")).where("lo = hi")
    per = per.drop("lo", "hi").join(flat.select(fold_col, "feature", F.col("lo").alias("flat")), [fold_col, "feature"], "left")
    tot = vals.groupBy("feature").agg(
        F.count(F.lit(1)).cast("double").alias("n"), F.avg("value").alias("mt"),
        (F.var_pop("value") * F.count(F.lit(1))).alias("m2t"))
    j = per.join(tot, "feature")
    n_o = F.col("n") - F.col("nf")
    m_o = (F.col("n") * F.col("mt") - F.col("nf") * F.col("mf")) / n_o
    delta = F.col("mf") - m_o
    m2_o = F.col("m2t") - F.col("m2f") - delta * delta * n_o * F.col("nf") / F.col("n")
    sd = F.sqrt(F.greatest(m2_o / n_o, F.lit(0.0)))
    scale = F.when(F.col("flat").isNull() & (sd > 0), sd).otherwise(F.lit(1.0))
    return j.where(n_o > 0).select(fold_col, "feature", F.coalesce("flat", m_o).alias("m"), scale.alias("s"))


def fold_standardize(long: DataFrame, fold_col: str = "fold") -> DataFrame:
    """Add z = (value - m) / s with the statistics of the row's training folds.

    The statistics table has folds x features rows and is broadcast.
    """
    stats = leave_fold_out_moments(long, fold_col)
    return long.join(F.broadcast(stats), [fold_col, "feature"], "left").withColumn(
        "z", (F.col("value") - F.col("m")) / F.col("s")).drop("m", "s")
