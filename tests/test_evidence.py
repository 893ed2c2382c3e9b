"""Item screening and treatment effects against plain Python. Rows are made up for the test."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from armwise.operators import effects, item_analysis

CHANGES = "subject_id long, score string, arm string, baseline double, final double, change double"


def mann_whitney(yes: list[float], no: list[float]) -> tuple[float | None, float | None]:
    """Share of won pairs and the tie-corrected p, from all pairs and each value's count."""
    if not yes or not no:
        return None, None
    wins = sum((a > b) + (a == b) / 2 for a in yes for b in no)
    n, pairs = len(yes) + len(no), len(yes) * len(no)
    ties = sum((yes + no).count(v) ** 3 - (yes + no).count(v) for v in set(yes + no))
    variance = pairs / 12 * (n + 1 - ties / (n * (n - 1)))
    return wins / pairs, math.erfc(abs(wins - pairs / 2) / math.sqrt(2 * variance)) if variance > 1e-9 else None


def test_screen_equals_counting_all_pairs(spark):
    source = random.Random(3)
    label = {i: source.choice([0, 1, 1, None]) for i in range(60)}
    level = {"A_1": lambda i: (label[i] or 0) + source.choice([0, 1]), "A_2": lambda i: source.choice([0, 1, 2, 3, None]),
             "A_3": lambda i: 1, "A_4": lambda i: None, "A_5": lambda i: 2 if label[i] == 1 else None}
    rows = [(i, item, None if (x := make(i)) is None else x / 3) for item, make in level.items() for i in range(60)]
    scored = spark.createDataFrame(rows, "subject_id long, item_code string, score double").repartition(5)
    got = {r["item_code"]: r for r in item_analysis.response_screen(
        scored, spark.createDataFrame(list(label.items()), "subject_id long, responder int")).collect()}
    assert set(got) == set(level)
    tested = {}
    for item, r in got.items():
        yes, no = ([s for i, code, s in rows if code == item and s is not None and label[i] == y] for y in (1, 0))
        auc, p = mann_whitney(yes, no)
        assert (r["n_responders"], r["n_others"]) == (len(yes), len(no))
        assert r["mean_responders"] == (pytest.approx(np.mean(yes)) if yes else None)
        assert r["auc"] == (None if auc is None else pytest.approx(auc)) and (p is None) == (r["p"] is None) == (r["q"] is None)
        if p is not None:
            assert r["p"] == pytest.approx(p, abs=1e-9)
            tested[item] = r["p"]
    assert set(tested) == {"A_1", "A_2"}
    low, high = sorted(tested, key=tested.get)
    assert got[high]["q"] == pytest.approx(tested[high])
    assert got[low]["q"] == pytest.approx(min(2 * tested[low], tested[high]))


def test_false_discovery_rate_of_known_values(spark):
    p = {"a": 0.01, "b": 0.04, "c": 0.03, "d": 0.5, "e": None}
    got = dict(item_analysis.with_false_discovery_rate(spark.createDataFrame(list(p.items()), "k string, p double")).select(
        "k", "q").collect())
    # Worked out by hand: 0.01 * 4, 0.04 * 4 / 3 (which also bounds 0.03 * 4 / 2), and 0.5.
    assert got == {"a": pytest.approx(0.04), "b": pytest.approx(0.16 / 3), "c": pytest.approx(0.16 / 3), "d": 0.5, "e": None}


def test_holm_of_known_values():
    assert effects.holm([0.01, 0.04, 0.03, 0.9]) == pytest.approx([0.04, 0.09, 0.09, 0.9])
