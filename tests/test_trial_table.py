"""The modelling table holds every scored questionnaire item beside the scales."""

from __future__ import annotations

import pytest

from armwise.operators import questionnaire
from armwise.operators.questionnaire import item_cells, item_scores, scale_totals
from armwise.plans import advantage_jobs
from armwise.sources.tables import read_table


def test_table_holds_the_score_of_every_item(spark, sf0001):
    table = {r["subject_id"]: r for r in advantage_jobs.build_trial_table(spark, sf0001).collect()}
    scores = item_scores(*(read_table(spark, sf0001, n) for n in ("answers", "scale_items"))).where(
        "score is not null").collect()
    known = [r for r in scores if r["subject_id"] in table]
    assert len({r["item_code"] for r in known}) > 100
    assert all(table[r["subject_id"]][r["item_code"]] == pytest.approx(r["score"]) for r in known)


def test_headers_are_not_parsed_for_every_answer(spark, sf0001, capsys):
    cells = item_cells(read_table(spark, sf0001, "answers")).where("item_code not in ('AQ1', 'STAI_2')")
    cells.explain()
    plan = capsys.readouterr().out
    assert "item_header" in plan and "regexp" not in plan


def test_answers_are_moved_once_to_be_scored(spark, sf0001, capsys):
    scores = item_scores(*(read_table(spark, sf0001, n) for n in ("answers", "scale_items")))
    scale_totals(scores).explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange hashpartitioning(subject_id") == 1
    assert "regexp" not in plan


def test_scores_are_widened_where_they_lie(spark, sf0001, capsys):
    scores = item_scores(*(read_table(spark, sf0001, n) for n in ("answers", "scale_items"))).where("item_code != 'AQ2'")
    codes = ["STAI_2", "AQ2", "AQ1"]
    wide = questionnaire.score_arrays(scores, codes)
    wide.explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning(subject_id") == 1
    known = {(r["subject_id"], r["item_code"]): r["score"] for r in scores.collect()}
    rows = wide.collect()
    assert {r["subject_id"] for r in rows} == {s for s, code in known if code in codes}
    assert all(r["scores"] == [known.get((r["subject_id"], c)) for c in codes] for r in rows)


def test_sweep_scores_the_answers_once(spark, sf0001, monkeypatch):
    calls = []

    def scored(*args):
        calls.append(args)
        return item_scores(*args)

    def stop(*args):
        raise InterruptedError

    monkeypatch.setattr(questionnaire, "item_scores", scored)
    monkeypatch.setattr(advantage_jobs, "fitted", stop)
    with pytest.raises(InterruptedError):
        advantage_jobs.experiment_sweep(spark, sf0001)
    assert len(calls) == 1
