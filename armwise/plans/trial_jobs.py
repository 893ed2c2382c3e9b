"""Jobs over the trial's questionnaire, roster and visit tables.

Each job takes a SparkSession and the folder holding the tables, and returns
a DataFrame with a fixed schema.  Jobs that write a table put it into the
checkpoint folder and return it as read from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from armwise.functions.stats import t_two_sided_p
from armwise.operators import cohort, outcomes, questionnaire
from armwise.operators.gram import ols
from armwise.session import written
from armwise.sources.tables import read_table


def _t(spark, root, name):
    return read_table(spark, root, name)


def _trial_visits(spark: SparkSession, root: str) -> DataFrame:
    return cohort.trial_visits(_t(spark, root, "visits"), _t(spark, root, "rosters"),
                               _t(spark, root, "visit_schedule"))


# questionnaire answers -------------------------------------------------------

def _item_scores(spark: SparkSession, root: str) -> DataFrame:
    return questionnaire.item_scores(_t(spark, root, "answers"), _t(spark, root, "scale_items"))


def answers_item_scores(spark: SparkSession, root: str) -> DataFrame:
    """Scored items of each subject's latest submission per form, written as a table."""
    return written(_item_scores(spark, root), "answers_item_scores")


def normalize_item_headers(spark: SparkSession, root: str) -> DataFrame:
    """Raw header -> canonical item code, with distinct row counts."""
    return questionnaire.normalize_headers(_t(spark, root, "answers"))


def answers_unscorable(spark: SparkSession, root: str) -> DataFrame:
    """Quarantine of item cells whose answer is null or matches no label, written as a table."""
    cells = questionnaire.unscorable_cells(_t(spark, root, "answers"), _t(spark, root, "scale_items"))
    return written(cells, "answers_unscorable")


def baseline_scale_totals(spark: SparkSession, root: str) -> DataFrame:
    """Per subject and scale: count, mean and sum of scored items."""
    return questionnaire.scale_totals(_item_scores(spark, root))


def submission_completeness(spark: SparkSession, root: str) -> DataFrame:
    """Per submission: scored, null and unmapped cells against the codebook size."""
    return questionnaire.submission_completeness(_t(spark, root, "answers"), _t(spark, root, "scale_items"))


def late_arrival_report(spark: SparkSession, root: str) -> DataFrame:
    """Per form and ingestion day: rows and rows arriving more than a day late."""
    return questionnaire.late_arrivals(_t(spark, root, "answers"))


def label_feature_names(spark: SparkSession, root: str) -> DataFrame:
    """Display label for every feature code, falling back to the code."""
    return questionnaire.feature_labels(_t(spark, root, "item_texts"), _t(spark, root, "answers"))


def serialize_subject_rows(spark: SparkSession, root: str) -> DataFrame:
    """Each subject's latest answers as `question: answer` lines."""
    scored = _item_scores(spark, root)
    labels = label_feature_names(spark, root)
    return questionnaire.serialize_subjects(scored, labels)


# roster ------------------------------------------------------------------------

def roster_arm_codes(spark: SparkSession, root: str) -> DataFrame:
    """Arm and +/-0.5 arm code per singly-allocated subject."""
    return cohort.roster_arm_codes(_t(spark, root, "rosters"))


def roster_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Subjects listed more than once, flagged when both arms appear."""
    return cohort.roster_conflicts(_t(spark, root, "rosters"))


def site_arm_balance(spark: SparkSession, root: str) -> DataFrame:
    """Subjects per site and arm with each arm's share of the site."""
    return cohort.site_arm_balance(roster_arm_codes(spark, root))


# visits ------------------------------------------------------------------------

def select_trial_visits(spark: SparkSession, root: str) -> DataFrame:
    """Baseline, midpoint and final visit per cohort subject by exact event name."""
    return _trial_visits(spark, root)


def visit_event_audit(spark: SparkSession, root: str) -> DataFrame:
    """Rows and subjects per raw event name, flagged when scheduled exactly."""
    return cohort.visit_event_audit(_t(spark, root, "visits"), _t(spark, root, "visit_schedule"))


def visit_completion(spark: SparkSession, root: str) -> DataFrame:
    """Retention per arm and scheduled visit."""
    return cohort.visit_completion(_t(spark, root, "visits"), _t(spark, root, "rosters"),
                                   _t(spark, root, "visit_schedule"))


def visit_zscores(spark: SparkSession, root: str) -> DataFrame:
    """Long panel of anxiety scores standardized by the pooled baseline."""
    return outcomes.visit_zscores(_trial_visits(spark, root))


def composite_anxiety(spark: SparkSession, root: str) -> DataFrame:
    """Per subject and time: mean of the present baseline-standardized scores."""
    return outcomes.composite(_trial_visits(spark, root))


def subject_slopes(spark: SparkSession, root: str) -> DataFrame:
    """Least-squares slope of the composite over time per subject."""
    return outcomes.subject_slopes(composite_anxiety(spark, root))


def mixed_model_slopes(spark: SparkSession, root: str) -> DataFrame:
    """Predicted random slope per subject from a REML mixed model."""
    table, _ = outcomes.mixed_model_slopes(composite_anxiety(spark, root))
    return table


def change_scores(spark: SparkSession, root: str) -> DataFrame:
    """Final minus baseline raw score per subject and questionnaire total."""
    return outcomes.change_scores(_trial_visits(spark, root))


def responder_labels(spark: SparkSession, root: str) -> DataFrame:
    """State and trait responder labels (a fall of at least 7 points)."""
    return outcomes.responder_labels(_trial_visits(spark, root))


def arm_change_means(spark: SparkSession, root: str) -> DataFrame:
    """Mean, count, sample deviation and responder share of change per arm and score."""
    return outcomes.arm_change_means(change_scores(spark, root))


def visit_box_stats(spark: SparkSession, root: str) -> DataFrame:
    """Quartiles and whiskers of each total per arm and visit time."""
    vals = outcomes.long_scores(_trial_visits(spark, root))
    return outcomes.box_stats(vals, ["arm", "time", "score"]).select(
        "arm", "time", "score", "n", "q1", "median", "q3", "whisker_low", "whisker_high")


def _state_change(spark: SparkSession, root: str) -> DataFrame:
    ch = change_scores(spark, root)
    return ch.where((F.col("score") == "stai_state") & F.col("change").isNotNull())


def engagement_change_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Per arm: Pearson correlation of minutes listened with the state-anxiety change."""
    prof = _t(spark, root, "profiles").select("subject_id", "minutes_listened")
    rows = _state_change(spark, root).join(prof, "subject_id")
    n = F.count(F.lit(1))
    return rows.groupBy("arm").agg(
        n.alias("n"),
        F.when(n >= 2, outcomes.pearson("minutes_listened", "change")).alias("r"),
        F.avg("minutes_listened").alias("mean_minutes"), F.avg("change").alias("mean_change"))


def treatment_moderation_by_age(spark: SparkSession, root: str) -> DataFrame:
    """OLS of the state-anxiety change on baseline, age, arm and age x arm."""
    prof = _t(spark, root, "profiles").select("subject_id", F.col("age").cast("double").alias("age"))
    rows = (_state_change(spark, root).join(prof, "subject_id").where(F.col("age").isNotNull())
            .select(F.col("change").alias("y"), F.col("baseline"), "age",
                    F.when(F.col("arm") == "treated", 1.0).otherwise(0.0).alias("treated")))
    rows = rows.withColumn("age_x_treated", F.col("age") * F.col("treated"))
    fit = ols(rows, "y", ["baseline", "age", "treated", "age_x_treated"])
    out = []
    for term, est, se in zip(fit["terms"], fit["coef"], fit["se"]):
        t = est / se if se and se > 0 else float("nan")
        out.append((term, float(est), float(se), float(t), float(t_two_sided_p(t, fit["df_resid"])),
                    int(fit["n"]), float(fit["r2"])))
    return spark.createDataFrame(
        out, "term string, estimate double, std_error double, t double, p double, n bigint, r2 double")
