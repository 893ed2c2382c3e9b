"""What the trial shows: effects of treatment, response in subgroups, and where participants are lost."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from armwise.functions.stats import t_quantile, t_two_sided_p
from armwise.operators.item_analysis import LEAST_P
from armwise.sources.tables import VISIT_SCORES

EFFECT_SCHEMA = ("score string, n_treated bigint, n_control bigint, difference double, std_error double, ci_lower double, "
                 "ci_upper double, effect_size double, p double, p_holm double")
#: Profile fields with one level each, and fields that list levels between commas.
SINGLE_FIELDS, LIST_FIELDS = ("birth_sex", "prior_meditate", "ethnicity"), ("diagnosed_anxiety", "diagnosed_disorders")
NORMAL_95 = 1.959964
REQUIREMENTS = ("randomized", "baseline_visit", "midpoint_visit", "final_visit", "outcome", "baseline_answers", "profile")


def adjusted_difference(arms: dict) -> dict | None:
    """Difference between arms in the final value at equal baselines, from each arm's moments; None without a unique fit.

    Least squares on an intercept, the baseline and the arm has one slope for both arms, that of the deviations from
    each arm's means.
    """
    if set(arms) != {"treated", "control"}:
        return None
    t, c = arms["treated"], arms["control"]
    n, sxx, sxy, syy = (t[k] + c[k] for k in ("n", "sxx", "sxy", "syy"))
    if n < 4 or sxx <= 0:
        return None
    slope, apart = sxy / sxx, t["x"] - c["x"]
    difference = t["y"] - c["y"] - slope * apart
    error = math.sqrt(max(syy - slope * sxy, 0.0) / (n - 3) * (1 / t["n"] + 1 / c["n"] + apart ** 2 / sxx))
    half = t_quantile(0.975, n - 3) * error
    deviation = math.sqrt((sxx + t["n"] * c["n"] / n * apart ** 2) / (n - 1))
    if error:
        p = t_two_sided_p(difference / error, n - 3)
    else:
        p = 0.0 if difference else 1.0
    return {"difference": difference, "std_error": error, "ci_lower": difference - half, "ci_upper": difference + half,
            "effect_size": difference / deviation, "p": 0.0 if p < LEAST_P else p}


def holm(p_values: list[float]) -> list[float]:
    """Holm's step-down correction, in the given order."""
    out, highest = [0.0] * len(p_values), 0.0
    for rank, i in enumerate(sorted(range(len(p_values)), key=p_values.__getitem__)):
        highest = max(highest, min(1.0, (len(p_values) - rank) * p_values[i]))
        out[i] = highest
    return out


def treatment_effects(changes: DataFrame, scores=VISIT_SCORES) -> DataFrame:
    """Baseline-adjusted difference between the arms per score, over subjects with both values.

    `changes` is the output of `outcomes.change_scores`.  One pass gives the moments of each arm and score; only those
    few rows reach the driver.
    """
    rows = changes.where(F.col("change").isNotNull()).groupBy("score", "arm").agg(
        F.count(F.lit(1)).alias("n"), F.avg("baseline").alias("x"), F.avg("final").alias("y"),
        F.regr_sxx("final", "baseline").alias("sxx"), F.regr_sxy("final", "baseline").alias("sxy"),
        F.regr_syy("final", "baseline").alias("syy")).collect()
    arms: dict[str, dict] = {s: {} for s in scores}
    for r in rows:
        arms[r["score"]][r["arm"]] = r.asDict()
    fits = {s: fit for s in scores if (fit := adjusted_difference(arms[s]))}
    corrected = dict(zip(fits, holm([f["p"] for f in fits.values()]), strict=True))
    names = ("difference", "std_error", "ci_lower", "ci_upper", "effect_size", "p")
    return changes.sparkSession.createDataFrame(
        [(s, *(arms[s].get(a, {"n": 0})["n"] for a in ("treated", "control")),
          *(fits.get(s, {}).get(c) for c in names), corrected.get(s)) for s in scores], EFFECT_SCHEMA)


def subgroup_rates(labels: DataFrame, profiles: DataFrame, single=SINGLE_FIELDS, lists=LIST_FIELDS) -> DataFrame:
    """Response rate per arm in every level of the profile fields, and the arms' difference with its 95% interval.

    `labels` has subject_id, arm and responder (1, 0 or null).  Case and white space at the ends of a level don't count.
    A subject counts once in each of its levels, also if its profile is repeated, and in the row `all`.
    """
    def levels(field, parts):
        tidy = F.transform(parts, lambda x: F.lower(F.regexp_replace(x, r"^\s+|\s+$", "")))
        return F.transform(F.filter(tidy, lambda x: x != ""), lambda x: F.struct(F.lit(field).alias("field"), x.alias("level")))

    none = F.array().cast("array<struct<field:string,level:string>>")
    found = [levels(f, F.array(f)) for f in single] + [levels(f, F.split(f, ",")) for f in lists]
    every = F.array(F.struct(F.lit("all").alias("field"), F.lit("all").alias("level")))
    members = profiles.select("subject_id", F.explode(F.concat(every, *(F.coalesce(x, none) for x in found))).alias("at"))
    members = members.select("subject_id", "at.*").distinct()
    rows = members.join(labels.where(F.col("responder").isNotNull()), "subject_id")

    def rate(arm):
        return F.avg(F.when(F.col("arm") == arm, F.col("responder")))

    per = rows.groupBy("field", "level").agg(
        F.count_if(F.col("arm") == "treated").alias("n_treated"), F.count_if(F.col("arm") == "control").alias("n_control"),
        rate("treated").alias("rate_treated"), rate("control").alias("rate_control"))
    per = per.withColumn("difference", F.col("rate_treated") - F.col("rate_control"))
    variance = sum(F.try_divide(F.col(f"rate_{a}") * (1 - F.col(f"rate_{a}")), F.col(f"n_{a}")) for a in ("treated", "control"))
    half = NORMAL_95 * F.sqrt(variance)
    return per.withColumns({"ci_lower": F.col("difference") - half, "ci_upper": F.col("difference") + half})


def flow_steps(cohort: DataFrame, visits: DataFrame, answers: DataFrame, profiles: DataFrame) -> DataFrame:
    """Per randomized subject: arm, and the number of the first requirement not met (null if all are).

    `cohort` has subject_id and arm, `visits` is the output of `cohort.trial_visits`.
    """
    scored = F.col("stai_state").isNotNull() | F.col("stai_trait").isNotNull()
    seen = visits.groupBy("subject_id").agg(
        *(F.max(F.col("time") == t).alias(name) for t, name in zip((0.0, 0.5, 1.0), REQUIREMENTS[1:4], strict=True)),
        (F.count_if(scored & F.col("time").isin(0.0, 0.5, 1.0)) == 3).alias("outcome"))
    answered = answers.where(F.col("form") == "baseline").select("subject_id").distinct().withColumn("baseline_answers", F.lit(True))
    known = profiles.select("subject_id").distinct().withColumn("profile", F.lit(True))
    table = cohort.select("subject_id", "arm", F.lit(True).alias("randomized"))
    for part in (seen, answered, known):
        table = table.join(part, "subject_id", "left")
    met = F.array(*(F.coalesce(F.col(r), F.lit(False)) for r in REQUIREMENTS))
    return table.select("subject_id", "arm", F.nullif(F.array_position(met, F.lit(False)), F.lit(0).cast("long")).cast(
        "int").alias("lost_at"))


def lost_subjects(steps: DataFrame) -> DataFrame:
    """Subjects who miss a requirement, with the first that they miss."""
    names = F.array(*map(F.lit, REQUIREMENTS))
    return steps.where(F.col("lost_at").isNotNull()).select(
        "subject_id", "arm", F.col("lost_at").alias("step"), F.element_at(names, F.col("lost_at")).alias("requirement"))


def flow_counts(steps: DataFrame) -> DataFrame:
    """Per arm and requirement: subjects who meet it and all before it, those lost at it, and the share that remains."""
    per = steps.groupBy("arm").agg(F.count(F.lit(1)).alias("all"), F.array(*(
        F.count_if(F.col("lost_at").isNull() | (F.col("lost_at") > i)) for i in range(len(REQUIREMENTS) + 1))).alias("left"))
    rows = per.select("arm", "all", "left", F.posexplode(F.array(*map(F.lit, REQUIREMENTS))).alias("at", "requirement"))
    remaining = F.get("left", F.col("at") + 1)
    return rows.select("arm", (F.col("at") + 1).alias("step"), "requirement", remaining.alias("n_remaining"),
                       (F.get("left", F.col("at")) - remaining).alias("n_lost"), (remaining / F.col("all")).alias("share"))
