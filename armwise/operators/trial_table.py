"""The per-subject modelling table of the advantage study.

One row per randomized subject with a complete outcome: the arm and its
+/-0.5 code, the baseline anxiety composite, the mixed-model outcome `y`
(the subject's deviation from the common slope of the composite, so that a
negative value means a faster decline than average), and the encoded
baseline features:

- `STAI_1`, `AQ7` and so on: 0-1 score of each questionnaire item in the
  subject's latest submission of its form;
- `scale_<name>`: mean 0-1 item score of each questionnaire scale in the
  subject's latest baseline submission;
- `age`, `tmb_base`, `lc_baseline` from the second survey;
- `prior_meditate`: the two-level answer centred to -0.5/+0.5;
- `ethnicity_<level>`: drop-last dummies;
- `DA_<condition>`, `DD_<condition>`: exact-token multi-select flags.

Item scores, by far the most values, are kept as one array per subject.  The
other features are first built in long form (subject, feature, value), which has
a fixed schema whatever the vocabulary, and then pivoted on the feature names;
the name list is a bounded vocabulary (items, scales and encoder levels).  A
missing value of a subject in the table takes the feature's mean over the table.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from armwise.operators import cohort, encoders, outcomes, questionnaire
from armwise.session import cut_lineage

META_COLUMNS = ("subject_id", "arm", "arm_code", "baseline_composite", "y")
PROFILE_NUMBERS = ("age", "tmb_base", "lc_baseline")
FLAG_PREFIXES = {"diagnosed_anxiety": "DA_", "diagnosed_disorders": "DD_"}
# Scale means of the questionnaires whose totals make up the outcome.
SOURCE_SCALES = ("scale_stai_state", "scale_stai_trait")


def _clean_name(c: F.Column) -> F.Column:
    return F.regexp_replace(c, r"[^A-Za-z0-9_]+", "_")


@dataclass
class BaselineFeatures:
    """Every encoded baseline feature, stored: `scores` of the items `codes` per subject, and the others in long form."""
    items: DataFrame
    codes: list[str]
    others: DataFrame


def baseline_features(answers: DataFrame, scale_items: DataFrame, profiles: DataFrame) -> BaselineFeatures:
    """The features of every subject with answers or a profile."""
    codes = sorted(r["item_code"] for r in questionnaire.codebook(scale_items).select("item_code").collect() if r[0])
    scored = questionnaire.item_scores(answers, scale_items)
    items = cut_lineage(questionnaire.score_arrays(scored, codes))
    scores = items.select("subject_id", F.posexplode("scores").alias("number", "score")).select(
        "subject_id", F.array(*map(F.lit, codes))[F.col("number")].alias("item_code"), "score")
    return BaselineFeatures(items, codes, cut_lineage(long_features(scores, profiles)))


def long_features(scores: DataFrame, profiles: DataFrame) -> DataFrame:
    """(subject_id, feature, value) for the scale means of the item `scores` and the encoded profile."""
    scales = questionnaire.scale_totals(scores).select(
        "subject_id", F.concat(F.lit("scale_"), F.lower("scale")).alias("feature"),
        F.col("mean_score").alias("value"))
    numbers = profiles.select("subject_id", F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value"))
        for c in PROFILE_NUMBERS])).alias("f")).select("subject_id", "f.feature", "f.value")
    meditate = encoders.center_binary(profiles, "prior_meditate", out="value").select(
        "subject_id", F.lit("prior_meditate").alias("feature"), "value")
    ethnicity = encoders.dummy_encode(profiles, "ethnicity").select(
        "subject_id", _clean_name(F.col("column")).alias("feature"), "value")
    flags = encoders.multi_hot(profiles, FLAG_PREFIXES).select(
        "subject_id", _clean_name(F.col("flag")).alias("feature"), F.col("value").cast("double"))
    out = scales
    for part in (numbers, meditate, ethnicity, flags):
        out = out.unionByName(part)
    return out


def outcome_rows(visits: DataFrame, rosters: DataFrame, visit_schedule: DataFrame,
                 scores: Sequence[str] = outcomes.ANXIETY_SCORES) -> tuple[DataFrame, dict]:
    """(subject_id, arm, arm_code, baseline_composite, y) and the mixed-model fit."""
    trial = cohort.trial_visits(visits, rosters, visit_schedule)
    comp = cut_lineage(outcomes.composite(trial, scores))
    slopes, fit = outcomes.mixed_model_slopes(comp)
    base = comp.where(F.col("time") == 0.0).select(
        "subject_id", F.col("composite").alias("baseline_composite"))
    arms = cohort.roster_arm_codes(rosters).select("subject_id", "arm_code")
    rows = slopes.select("subject_id", "arm", "y").join(arms, "subject_id").join(base, "subject_id")
    return rows.select(*META_COLUMNS), fit


def trial_table(answers: DataFrame, scale_items: DataFrame, visits: DataFrame, rosters: DataFrame,
                visit_schedule: DataFrame, profiles: DataFrame, scores: Sequence[str] = outcomes.ANXIETY_SCORES,
                baseline: BaselineFeatures | None = None) -> tuple[DataFrame, list[str]]:
    """The wide modelling table and its feature names (sorted).

    A subject must have an outcome, baseline answers and a profile.  The questionnaires that the outcome is made of
    give no scale feature.  `baseline` is a result of `baseline_features`, for several tables.
    """
    rows, _ = outcome_rows(visits, rosters, visit_schedule, scores)
    answered = answers.where(F.col("form") == "baseline").select("subject_id").distinct()
    rows = cut_lineage(rows.join(answered, "subject_id", "left_semi").join(profiles, "subject_id", "left_semi"))
    baseline = baseline or baseline_features(answers, scale_items, profiles)
    long = baseline.others.where(~F.col("feature").isin(*SOURCE_SCALES)).join(rows, "subject_id", "left_semi")
    # One row for each feature, a bounded vocabulary.
    means = dict(long.groupBy("feature").agg(F.avg("value")).where("avg(value) is not null").collect())
    wide = long.groupBy("subject_id").pivot("feature", sorted(means)).agg(F.first("value"))
    item_means = {baseline.codes[i]: (i, mean) for i, mean in baseline.items.join(rows, "subject_id", "left_semi").select(
        F.posexplode("scores")).groupBy("pos").agg(F.avg("col")).where("avg(col) is not null").collect()}
    items = {c: F.coalesce(F.col("scores")[i], F.lit(mean)).alias(c) for c, (i, mean) in item_means.items()}
    names = sorted({*means, *items})
    table = rows.join(wide, "subject_id").fillna(means).join(baseline.items, "subject_id", "left")
    return table.select(*META_COLUMNS, *[items.get(n, n) for n in names]), names
