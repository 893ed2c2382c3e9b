"""Jobs that weigh the trial's evidence: reliability of its scales, effects, subgroups and participant flow.

Each job takes a SparkSession and the folder holding the tables, and returns a DataFrame with a fixed schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from armwise.operators import cohort, effects, item_analysis, questionnaire
from armwise.plans import trial_jobs
from armwise.session import cut_lineage, written
from armwise.sources.tables import read_table


def _item_scores(spark: SparkSession, root: str) -> DataFrame:
    return questionnaire.item_scores(read_table(spark, root, "answers"), read_table(spark, root, "scale_items"))


def _state_responders(spark: SparkSession, root: str) -> DataFrame:
    return trial_jobs.responder_labels(spark, root).select("subject_id", "arm", F.col("responder_state").alias("responder"))


def item_reliability(spark: SparkSession, root: str) -> DataFrame:
    """Cronbach's alpha of every scale, and how each item fits it."""
    return item_analysis.reliability(_item_scores(spark, root), read_table(spark, root, "scale_items"))


def item_response_screen(spark: SparkSession, root: str) -> DataFrame:
    """Which items tell treated responders from treated non-responders, with false discovery control."""
    treated = _state_responders(spark, root).where(F.col("arm") == "treated")
    return item_analysis.response_screen(_item_scores(spark, root), treated)


def treatment_effects(spark: SparkSession, root: str) -> DataFrame:
    """Baseline-adjusted difference between the arms at the final visit, per questionnaire total."""
    return effects.treatment_effects(trial_jobs.change_scores(spark, root))


def subgroup_response_rates(spark: SparkSession, root: str) -> DataFrame:
    """State-anxiety response per arm in every profile subgroup."""
    return effects.subgroup_rates(_state_responders(spark, root), read_table(spark, root, "profiles"))


def participant_flow(spark: SparkSession, root: str) -> DataFrame:
    """How many randomized subjects meet each requirement of the analysis; the lost ones are written as a table."""
    steps = cut_lineage(effects.flow_steps(
        cohort.cohort_by_label(read_table(spark, root, "rosters")), trial_jobs.select_trial_visits(spark, root),
        read_table(spark, root, "answers"), read_table(spark, root, "profiles")))
    written(effects.lost_subjects(steps), "lost_subjects")
    return effects.flow_counts(steps)
