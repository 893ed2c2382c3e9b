"""Item analysis: how well questionnaire items fit their scale, and which items tell responders from others.

Both operators take the output of `questionnaire.item_scores`.  The many rows are aggregated once, into a table whose
size depends on the codebook only: covariances of item pairs, or counts per item and score.  No subject and no item is
ever gathered in one task.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from armwise.functions.stats import normal_two_sided_p
from armwise.operators.questionnaire import codebook, scale_of_item

#: Sums of covariances under this share of the variances are rounding errors of zero.
ROUNDING = 1e-12
#: Smaller p-values are given as 0.
LEAST_P = 1e-9


def item_covariances(scored: DataFrame, items: DataFrame) -> DataFrame:
    """Sample covariance of every two items of a scale over the subjects who have both scores.

    `items` has item_code, scale and steps (number of labels less one).  Scores are turned back into whole label
    numbers, whose sums are exact, so an item that never varies has a covariance of exactly 0.  Both orders of a pair
    are given, and each item with itself.  Pairs with fewer than two subjects have a null covariance.
    """
    marks = scored.where(F.col("score").isNotNull()).join(F.broadcast(items), "item_code").select(
        "subject_id", "scale", F.struct("item_code", "steps", F.round(F.col("score") * F.col("steps")).alias("mark")).alias("a"))
    # One subject's answers to one scale: at most one row per codebook item.
    sheets = marks.groupBy("subject_id", "scale").agg(F.collect_list("a").alias("sheet"))
    pairs = sheets.select(F.explode("sheet").alias("a"), "sheet").select("a", F.explode("sheet").alias("b"))
    sums = pairs.groupBy(F.col("a.item_code").alias("item_code"), F.col("b.item_code").alias("other"),
                         (F.col("a.steps") * F.col("b.steps")).alias("unit")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("a.mark").alias("x"), F.sum("b.mark").alias("y"),
        F.sum(F.col("a.mark") * F.col("b.mark")).alias("xy"))
    n = F.col("n")
    return sums.select("item_code", "other", "n", F.when(
        n > 1, (n * F.col("xy") - F.col("x") * F.col("y")) / (n * (n - 1.0)) / F.col("unit")).alias("covariance"))


def reliability(scored: DataFrame, scale_items: DataFrame) -> DataFrame:
    """Per codebook item: Cronbach's alpha of its scale, alpha without the item, and its correlation with the rest.

    Covariances rest on all subjects who answered both items, so a missing answer costs a subject only the pairs it is
    part of.  Figures that need a covariance of fewer than two subjects, or a divisor that isn't positive, are null.
    """
    items = codebook(scale_items).select(
        "item_code", scale_of_item().alias("scale"), (F.size("labels") - 1).alias("steps"))
    own = F.col("item_code") == F.col("other")
    per = item_covariances(scored, items).groupBy("item_code").agg(
        F.sum("covariance").alias("row"), F.count("covariance").alias("known"),
        F.max(F.when(own, F.col("covariance"))).alias("variance"), F.max(F.when(own, F.col("n"))).alias("n"))
    table = items.join(per, "item_code", "left").select(
        "scale", "item_code", F.coalesce("n", F.lit(0)).cast("long").alias("n"), F.coalesce("row", F.lit(0.0)).alias("row"),
        F.coalesce("known", F.lit(0)).alias("known"), "variance")
    whole = Window.partitionBy("scale")  # as many rows as the scale has items
    k, every = F.count(F.lit(1)).over(whole), F.sum("row").over(whole)
    variances = F.sum("variance").over(whole)
    mine = F.coalesce("variance", F.lit(0.0))
    table = table.select("*", k.alias("k"), every.alias("every"), variances.alias("variances"),
                         (k * k - F.sum("known").over(whole)).alias("missing"),
                         (every - 2 * F.col("row") + mine).alias("rest"))
    # Pairs that the item takes part in: its row and its column, which share one cell.
    involved = 2 * (F.col("k") - F.col("known")) - F.col("variance").isNull().cast("int")
    floor = ROUNDING * F.col("variances")

    def alpha(size, within, total):
        return F.when((size > 1) & (total > floor), size / (size - 1) * (1 - within / total))

    return table.select(
        "scale", "item_code", "n",
        F.when(F.col("missing") == 0, alpha(F.col("k"), F.col("variances"), F.col("every"))).alias("alpha"),
        F.when(F.col("missing") == involved, alpha(F.col("k") - 1, F.col("variances") - mine, F.col("rest"))).alias(
            "alpha_without"),
        F.when((F.col("missing") == 0) & (F.col("variance") > 0) & (F.col("rest") > floor),
               (F.col("row") - mine) / F.sqrt(mine * F.col("rest"))).alias("rest_correlation"))


def with_false_discovery_rate(tests: DataFrame, p: str = "p", q: str = "q") -> DataFrame:
    """Add Benjamini and Hochberg's adjusted p-values over all rows with a p.

    The ordering runs in one task: `tests` has one row per test, not per observation.
    """
    ranked = tests.withColumn("_rank", F.row_number().over(Window.orderBy(F.col(p).asc_nulls_last())))
    m = F.count(p).over(Window.partitionBy())
    ranked = ranked.withColumn("_raised", F.col(p) * m / F.col("_rank"))
    least = F.min("_raised").over(Window.orderBy(F.col("_rank").desc()))
    return ranked.withColumn(q, F.when(F.col(p).isNotNull(), least)).drop("_rank", "_raised")


def response_screen(scored: DataFrame, labels: DataFrame) -> DataFrame:
    """Per item: how well its score tells responders from others, by a Mann-Whitney test corrected for ties.

    `labels` has subject_id and responder (1, 0 or null).  An item's scores take few values, so counts per value give
    the exact ranks.  Every item that `scored` holds gets a row, also without any labelled subject.
    """
    known = labels.where(F.col("responder").isNotNull()).select("subject_id", "responder")
    counts = scored.select("subject_id", "item_code", "score").join(known, "subject_id", "left").groupBy(
        "item_code", "score").agg(F.count_if(F.col("responder") == 1).alias("yes"), F.count_if(F.col("responder") == 0).alias("no"))
    scale = F.col("score").isNotNull().cast("long")
    earlier = Window.partitionBy("item_code").orderBy("score").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.select("item_code", "score", (F.col("yes") * scale).alias("yes"), (F.col("no") * scale).alias("no"))
    counts = counts.withColumn("below", F.coalesce(F.sum("no").over(earlier), F.lit(0)))
    tied = (F.col("yes") + F.col("no")).cast("double")
    per = counts.groupBy("item_code").agg(
        F.sum("yes").alias("n_responders"), F.sum("no").alias("n_others"),
        F.sum(F.col("yes") * F.col("score")).alias("sum_yes"), F.sum(F.col("no") * F.col("score")).alias("sum_no"),
        F.sum(F.col("yes") * (F.col("below") + F.col("no") / 2)).alias("wins"),
        F.sum(tied * tied * tied - tied).alias("ties"))
    a, b = F.col("n_responders").cast("double"), F.col("n_others").cast("double")
    n = a + b
    both = (a > 0) & (b > 0)
    spread = F.when(both, a * b / 12 * (n + 1 - F.col("ties") / (n * (n - 1))))

    @F.pandas_udf("double")
    def two_sided(z: pd.Series) -> pd.Series:
        return z.map(normal_two_sided_p, na_action="ignore").astype("float64")

    tests = per.select(
        "item_code", "n_responders", "n_others", F.when(a > 0, F.col("sum_yes") / a).alias("mean_responders"),
        F.when(b > 0, F.col("sum_no") / b).alias("mean_others"), F.when(both, F.col("wins") / (a * b)).alias("auc"),
        two_sided(F.when(spread > ROUNDING * a * b, (F.col("wins") - a * b / 2) / F.sqrt(spread))).alias("p"))
    p = F.when(F.col("p") < LEAST_P, 0.0).when(~F.isnan("p"), F.col("p"))
    return with_false_discovery_rate(tests.withColumn("p", p))
