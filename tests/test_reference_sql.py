"""Each job that has reference SQL returns exactly what the SQL returns in DuckDB."""

from __future__ import annotations

import pytest

from armwise.plans import evidence_jobs, trial_jobs
from armwise.plans.reference_sql import available
from tests.oracle import compare_job

JOBS = vars(trial_jobs) | vars(evidence_jobs)
NAMES = [name for name in available() if name in JOBS]  # the others are streams


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_reference_sql_on_odd_tables(spark, odd_root, name):
    assert compare_job(spark, JOBS[name], odd_root, name) == []


@pytest.mark.parametrize("name", ["answers_item_scores", "visit_completion", "change_scores",
                                  "submission_completeness", "visit_box_stats", "item_reliability",
                                  "subgroup_response_rates", "participant_flow"])
def test_job_matches_reference_sql_on_small_tables(spark, sf0001, name):
    assert compare_job(spark, JOBS[name], sf0001, name) == []
