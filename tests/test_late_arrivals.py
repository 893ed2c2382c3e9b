"""The late-arrival report compares as many answers in a task however many there are."""

from __future__ import annotations

from datetime import datetime, timedelta

from armwise.operators import questionnaire


def test_tasks_follow_the_number_of_answers(spark, monkeypatch, capsys):
    saved = datetime(2024, 5, 1, 12)
    # Answers made up for the test: every third comes two days late, and ids below 10 are delivered twice.
    rows = [(i, "baseline", saved, saved + timedelta(days=2 * (i % 3 == 0))) for i in [*range(40), *range(10)]]
    answers = spark.createDataFrame(rows, "answer_id long, form string, submitted_at timestamp, ingested_at timestamp")
    monkeypatch.setattr(questionnaire, "ROWS_A_TASK", 10)
    report = questionnaire.late_arrivals(answers)
    report.explain()
    assert "hashpartitioning(answer_id" in (plan := capsys.readouterr().out) and ", 6), REPARTITION" in plan
    assert sorted((r["n_rows"], r["n_late"], r["max_lag_seconds"]) for r in report.collect()) == [
        (14, 14, 172800), (26, 0, 0)]
