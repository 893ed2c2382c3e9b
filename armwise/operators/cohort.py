"""Randomization roster and visit selection.

The roster may list a subject twice, sometimes under the other arm; such
subjects are rejected rather than multiplied through later joins.  The visit
schedule is data (arm_label, event_name, time) and is matched exactly, so a
misspelled or re-cased event name drops out instead of being guessed at.
Scale notes: every aggregation is keyed by subject (or subject and time);
the schedule is a fixed reference table and is broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from armwise.sources.tables import TREATED_LABEL, VISIT_SCORES

TREATED_CODE = "hmp"
CONTROL_CODE = "wait"


def arm_from_code(code: F.Column) -> F.Column:
    return F.when(code == TREATED_CODE, F.lit("treated")).when(code == CONTROL_CODE, F.lit("control"))


def arm_from_label(label: F.Column) -> F.Column:
    return F.when(label == TREATED_LABEL, F.lit("treated")).otherwise(F.lit("control"))


def roster_arm_codes(rosters: DataFrame) -> DataFrame:
    """One row per subject allocated to a single arm: arm, arm_code (+/-0.5), site, time.

    Subjects listed under both arms are left out; repeated identical
    allocations collapse to one row.  The site is that of the earliest roster
    row, ties to the smallest site code.
    """
    per = rosters.groupBy("subject_id").agg(
        F.count_distinct("group_code").alias("n_arms"),
        F.first("group_code").alias("group_code"),
        F.min(F.struct("randomized_at", "site_code")).alias("first"))
    arm = arm_from_code(F.col("group_code"))
    return per.where(F.col("n_arms") == 1).select(
        "subject_id", arm.alias("arm"),
        F.when(arm == "treated", F.lit(0.5)).otherwise(F.lit(-0.5)).alias("arm_code"),
        F.col("first.site_code").alias("site_code"),
        F.col("first.randomized_at").alias("randomized_at"))


def roster_conflicts(rosters: DataFrame) -> DataFrame:
    """Subjects with more than one roster row; conflict when both arms appear."""
    per = rosters.groupBy("subject_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("group_code").alias("n_arms"),
        F.min("randomized_at").alias("first_at"),
        F.max("randomized_at").alias("last_at"))
    return per.where(F.col("n_rows") > 1).select(
        "subject_id", "n_rows", "n_arms", (F.col("n_arms") == 2).alias("conflict"),
        "first_at", "last_at")


def site_arm_balance(arm_codes: DataFrame) -> DataFrame:
    """Subjects per site and arm, and each arm's share of its site.

    The share window runs over the aggregated (site, arm) table, whose size
    is the number of sites times two.
    """
    per = arm_codes.groupBy("site_code", "arm").agg(F.count(F.lit(1)).alias("n_subjects"))
    site_total = F.sum("n_subjects").over(Window.partitionBy("site_code"))
    return per.withColumn("share", F.col("n_subjects") / site_total)


def cohort_by_label(rosters: DataFrame) -> DataFrame:
    """Roster subjects with one distinct arm_label: (subject_id, arm_label, arm)."""
    per = rosters.groupBy("subject_id").agg(
        F.count_distinct("arm_label").alias("n_labels"), F.first("arm_label").alias("arm_label"))
    return per.where(F.col("n_labels") == 1).select(
        "subject_id", "arm_label", arm_from_label(F.col("arm_label")).alias("arm"))


def schedule(visit_schedule: DataFrame) -> DataFrame:
    """The fixed visit schedule, one row per (arm_label, event_name)."""
    return visit_schedule.dropDuplicates(["arm_label", "event_name"]).select(
        "arm_label", "event_name", F.col("time").cast("double").alias("time"))


def trial_visits(visits: DataFrame, rosters: DataFrame, visit_schedule: DataFrame,
                 scores=VISIT_SCORES) -> DataFrame:
    """Each cohort subject's visit per scheduled time, by exact event name.

    When a subject has several matching visits at one time, the latest
    recorded_at wins, ties to the larger visit_id.  One row per
    (subject_id, time); score columns are copied unchanged.
    """
    cohort = cohort_by_label(rosters)
    matched = (
        visits.join(cohort, "subject_id")
        .join(F.broadcast(schedule(visit_schedule)), ["arm_label", "event_name"])
    )
    payload = F.struct("event_name", "visit_id", "recorded_at", *scores)
    best = matched.groupBy("subject_id", "time", "arm").agg(
        F.max_by(payload, F.struct("recorded_at", "visit_id")).alias("v"))
    return best.select("subject_id", "time", "arm", "v.event_name", "v.visit_id",
                       "v.recorded_at", *[F.col(f"v.{s}").alias(s) for s in scores])


def visit_event_audit(visits: DataFrame, visit_schedule: DataFrame) -> DataFrame:
    """Rows, subjects and repeat subjects per raw event name; scheduled when exact."""
    per_subject = visits.groupBy("event_name", "subject_id").agg(F.count(F.lit(1)).alias("k"))
    per = per_subject.groupBy("event_name").agg(
        F.sum("k").cast("long").alias("n_rows"),
        F.count(F.lit(1)).alias("n_subjects"),
        F.count_if(F.col("k") > 1).alias("n_repeat_subjects"))
    names = schedule(visit_schedule).select("event_name").distinct().withColumn("scheduled", F.lit(True))
    return per.join(F.broadcast(names), "event_name", "left").select(
        "event_name", "n_rows", "n_subjects", "n_repeat_subjects",
        F.coalesce(F.col("scheduled"), F.lit(False)).alias("scheduled"))


def visit_completion(visits: DataFrame, rosters: DataFrame, visit_schedule: DataFrame) -> DataFrame:
    """Per scheduled visit: randomized subjects of the arm, how many visited, repeats."""
    cohort = cohort_by_label(rosters)
    sched = schedule(visit_schedule)
    per_subject = (
        visits.select("subject_id", "event_name").join(cohort.select("subject_id", "arm_label"), "subject_id")
        .join(F.broadcast(sched.select("arm_label", "event_name")), ["arm_label", "event_name"])
        .groupBy("arm_label", "event_name", "subject_id").agg(F.count(F.lit(1)).alias("k"))
    )
    visited = per_subject.groupBy("arm_label", "event_name").agg(
        F.count(F.lit(1)).alias("n_visited"), F.count_if(F.col("k") > 1).alias("n_repeated"))
    randomized = cohort.groupBy("arm_label").agg(F.count(F.lit(1)).alias("n_randomized"))
    out = (sched.join(randomized, "arm_label", "left").join(visited, ["arm_label", "event_name"], "left"))
    n_rand = F.coalesce(F.col("n_randomized"), F.lit(0)).cast("long")
    n_vis = F.coalesce(F.col("n_visited"), F.lit(0)).cast("long")
    return out.select(
        "arm_label", "event_name", "time", n_rand.alias("n_randomized"), n_vis.alias("n_visited"),
        F.try_divide(n_vis.cast("double"), F.when(n_rand > 0, n_rand.cast("double"))).alias("share"),
        F.coalesce(F.col("n_repeated"), F.lit(0)).cast("long").alias("n_repeated"))
