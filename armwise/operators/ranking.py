"""Exact ranks, running totals and quantiles without a single-task window.

A window partitioned by a label or a fold puts every row of that group in one
task.  Here rows are first split into order-preserving buckets (the leading
bits of a uniform hash, or approximate quantile boundaries of a value), each
bucket is counted, the running offsets of the small bucket table are joined
back, and the final ordering happens within buckets only.  The result is exact;
only the balance of the buckets depends on the approximation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from armwise.functions.hashing import hash_bucket

_B = "_rk_bucket"


def _bucket_offsets(bucketed: DataFrame, group_cols: Sequence[str],
                    sums: dict[str, Column]) -> DataFrame:
    """Per (group, bucket): the totals of earlier buckets of the same group."""
    totals = bucketed.groupBy(*group_cols, _B).agg(*[v.alias(k) for k, v in sums.items()])
    w = (Window.partitionBy(*group_cols).orderBy(_B)
         .rowsBetween(Window.unboundedPreceding, -1))
    return totals.select(*group_cols, _B, *[
        F.coalesce(F.sum(k).over(w), F.lit(0)).alias(f"{k}_offset") for k in sums
    ])


def value_buckets(df: DataFrame, group_cols: Sequence[str], value_col: str,
                  n_buckets: int = 64, accuracy: int = 10000) -> DataFrame:
    """Add an order-preserving bucket of `value_col` within each group.

    Boundaries are approximate quantiles (a mergeable sketch, bounded memory);
    equal values always share a bucket.  The boundary table has one row per
    group and is broadcast; callers bound the number of groups.
    """
    probs = [i / n_buckets for i in range(1, n_buckets)]
    bounds = df.groupBy(*group_cols).agg(
        F.percentile_approx(value_col, probs, accuracy).alias("_rk_bounds"))
    if group_cols:
        joined = df.join(F.broadcast(bounds), list(group_cols), "left")
    else:
        # One boundary row for the whole input, joined on a constant key.
        joined = df.withColumn("_rk_one", F.lit(1)).join(
            F.broadcast(bounds.withColumn("_rk_one", F.lit(1))), "_rk_one", "left").drop("_rk_one")
    return joined.withColumn(
        _B, F.size(F.filter("_rk_bounds", lambda b: b < F.col(value_col)))
    ).drop("_rk_bounds")


def hash_buckets(df: DataFrame, hash_col: str, bits: int = 10) -> DataFrame:
    """Add the leading `bits` bits of a uniform 32-bit hash as the bucket."""
    return df.withColumn(_B, hash_bucket(F.col(hash_col), bits))


def rank_in_buckets(bucketed: DataFrame, group_cols: Sequence[str],
                    order_cols: Sequence[str | Column], rank_col: str = "rank", tasks: int | None = None) -> DataFrame:
    """Exact 1-based row number within each group, in `order_cols` order.

    `bucketed` must carry a bucket from `hash_buckets` or `value_buckets`
    that does not decrease along the order.  The offset table has one row
    per group and bucket and is broadcast.  `tasks` fixes the number of tasks
    that order the buckets, which otherwise follows their bytes.
    """
    offsets = _bucket_offsets(bucketed, group_cols, {"_rk_n": F.count(F.lit(1))})
    if tasks:
        bucketed = bucketed.repartition(tasks, *group_cols, _B)
    joined = bucketed.join(F.broadcast(offsets), [*group_cols, _B])
    w = Window.partitionBy(*group_cols, _B).orderBy(*order_cols)
    return joined.withColumn(
        rank_col, (F.col("_rk_n_offset") + F.row_number().over(w)).cast("long")
    ).drop(_B, "_rk_n_offset")


def totals_before(bucketed: DataFrame, group_cols: Sequence[str],
                  order_cols: Sequence[str | Column], sum_cols: Sequence[str]) -> DataFrame:
    """For each row, the sums of `sum_cols` over rows strictly earlier in its group.

    Rows must be unique in `order_cols` within a group (for example, one row
    per distinct score after an aggregation).  Adds `<col>_before`.
    """
    offsets = _bucket_offsets(bucketed, group_cols, {c: F.sum(c) for c in sum_cols})
    joined = bucketed.join(F.broadcast(offsets), [*group_cols, _B])
    w = (Window.partitionBy(*group_cols, _B).orderBy(*order_cols)
         .rowsBetween(Window.unboundedPreceding, -1))
    return joined.select(
        *[c for c in bucketed.columns if c != _B],
        *[(F.col(f"{c}_offset") + F.coalesce(F.sum(c).over(w), F.lit(0))).alias(f"{c}_before")
          for c in sum_cols],
    )


def exact_quantiles(df: DataFrame, group_cols: Sequence[str], value_col: str,
                    probs: Sequence[float], n_buckets: int = 64) -> DataFrame:
    """Quantiles with linear interpolation between order statistics.

    The quantile p sits at position p*(n-1) from 0 among the group's non-null
    values, as in `percentile` and numpy's default.  Ranks are exact and
    distributed; no group is collected into one task.  Returns one row per
    group and probability: (*group_cols, prob_index, prob, value, n).
    """
    vals = df.select(*group_cols, F.col(value_col).alias("_q_v")).where(F.col("_q_v").isNotNull())
    ranked = rank_in_buckets(value_buckets(vals, group_cols, "_q_v", n_buckets),
                             group_cols, ["_q_v"], "_q_rank")
    counts = vals.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("n"))
    prob_rows = F.posexplode(F.array(*[F.lit(float(p)) for p in probs])).alias("prob_index", "prob")
    wanted = counts.select(*group_cols, "n", prob_rows).withColumn(
        "_q_pos", F.col("prob") * (F.col("n") - 1)
    ).withColumn("_q_lo", F.floor("_q_pos").cast("long") + 1).withColumn(
        "_q_hi", F.ceil("_q_pos").cast("long") + 1)
    need = wanted.select(*group_cols, F.explode(F.array_distinct(F.array("_q_lo", "_q_hi"))).alias("_q_rank"))
    picked = ranked.join(F.broadcast(need.distinct()), [*group_cols, "_q_rank"], "left_semi")
    lo = picked.select(*group_cols, F.col("_q_rank").alias("_q_lo"), F.col("_q_v").alias("_q_vlo"))
    hi = picked.select(*group_cols, F.col("_q_rank").alias("_q_hi"), F.col("_q_v").alias("_q_vhi"))
    out = wanted.join(lo, [*group_cols, "_q_lo"]).join(hi, [*group_cols, "_q_hi"])
    frac = F.col("_q_pos") - (F.col("_q_lo") - 1)
    return out.select(
        *group_cols, F.col("prob_index").cast("int").alias("prob_index"), "prob",
        (F.col("_q_vlo") + frac * (F.col("_q_vhi") - F.col("_q_vlo"))).alias("value"),
        F.col("n").cast("long").alias("n"),
    )
