"""Evaluation metrics on the eight-row worked case and against brute force."""

import math
import random

import pytest

from rarerisk.operators import metrics as m
from rarerisk.operators.ranking import running_totals

EIGHT = [(0.9, 1), (0.8, 0), (0.8, 1), (0.6, 0), (0.4, 1), (0.3, 0), (0.2, 0), (0.1, 0)]


@pytest.fixture
def eight(spark):
    rows = [(7, i, p, y) for i, (p, y) in enumerate(EIGHT)]
    return spark.createDataFrame(rows, "run_id long, id long, probability double, stroke int")


def test_roc_auc_and_average_precision(eight):
    assert m.roc_auc(eight).first()["roc_auc"] == pytest.approx(0.833333, abs=1e-6)
    assert m.average_precision(eight).first()["average_precision"] == pytest.approx(0.755556, abs=1e-6)


def test_best_threshold_keeps_lowest_of_ties(eight):
    best = m.best_threshold(m.threshold_sweep(eight)).first()
    assert best["grid_index"] == 20
    assert best["threshold"] == 0.1 + 20 * ((0.9 - 0.1) / 80)
    assert best["score"] == pytest.approx(0.8)


def test_confusion_and_report(eight):
    cm = m.confusion_at(eight, 0.5).first()
    assert (cm["tn"], cm["fp"], cm["fn"], cm["tp"]) == (3, 2, 1, 2)
    rows = {r["row"]: r for r in m.classification_report(m.confusion_at(eight, 0.5)).collect()}
    assert rows["1"]["precision"] == pytest.approx(0.5)
    assert rows["1"]["recall"] == pytest.approx(2 / 3)
    assert rows["1"]["f1"] == pytest.approx(0.571429, abs=1e-6)
    assert rows["0"]["precision"] == pytest.approx(0.75)
    assert rows["0"]["f1"] == pytest.approx(0.666667, abs=1e-6)
    assert rows["accuracy"]["f1"] == pytest.approx(0.625)
    assert rows["accuracy"]["precision"] is None


def test_one_class_runs(spark):
    df = spark.createDataFrame([(1, 1, 0.3, 0), (1, 2, 0.6, 0)], "run_id long, id long, probability double, stroke int")
    assert m.roc_auc(df).first()["roc_auc"] is None
    assert m.binned_auc(df).first()["binned_auc"] == 0.0
    assert m.average_precision(df).first()["average_precision"] is None
    best = m.best_threshold(m.threshold_sweep(df)).first()
    assert (best["grid_index"], best["threshold"], best["score"]) == (None, 0.5, None)


def brute_auc(rows):
    pos = [p for p, y in rows if y == 1]
    neg = [p for p, y in rows if y == 0]
    wins = sum((a > b) + 0.5 * (a == b) for a in pos for b in neg)
    return wins / (len(pos) * len(neg))


def test_auc_matches_brute_force_with_skewed_runs(spark):
    rng = random.Random(3)
    rows = []
    for run, n in ((1, 900), (2, 40), (3, 7)):
        for i in range(n):
            y = int(rng.random() < 0.3)
            rows.append((run, i, round(min(1.0, max(0.0, rng.gauss(0.4 + 0.2 * y, 0.2))), 2), y))
    df = spark.createDataFrame(rows, "run_id long, id long, probability double, stroke int").repartition(5)
    got = {r["run_id"]: r["roc_auc"] for r in m.roc_auc(df).collect()}
    approx = {r["run_id"]: r["roc_auc_estimate"] for r in m.approx_roc_auc(df).collect()}
    for run in (1, 2, 3):
        want = brute_auc([(p, y) for r, _, p, y in rows if r == run])
        assert got[run] == pytest.approx(want, abs=1e-12)
        assert approx[run] == pytest.approx(want, abs=0.005)


def test_estimate_holds_for_tiny_scores(spark):
    rng = random.Random(8)
    rows = [(1, i, rng.random() * 1e-6 * (1 + i % 2), i % 2) for i in range(3000)]
    df = spark.createDataFrame(rows, "run_id long, id long, probability double, stroke int")
    want = brute_auc([(p, y) for _, _, p, y in rows])
    assert m.approx_roc_auc(df).first()["roc_auc_estimate"] == pytest.approx(want, abs=0.005)


def test_running_totals_match_prefix_sums(spark):
    rng = random.Random(5)
    rows = [("a" if rng.random() < 0.8 else "b", rng.random(), rng.randint(1, 5)) for _ in range(3000)]
    df = spark.createDataFrame(rows, "k string, x double, w long").repartition(7)
    out = running_totals(df, ["k"], ["x"], ["w"]).collect()
    for r in out:
        want = sum(w for k, x, w in rows if k == r["k"] and x < r["x"])
        assert r["w_before"] == want


def test_log_loss_clips(spark):
    df = spark.createDataFrame([(1, 1, 0.0, 1), (1, 2, 1.0, 1)], "run_id long, id long, probability double, stroke int")
    r = m.log_loss(df).first()
    assert r["rows"] == 2
    assert r["log_loss"] == pytest.approx((-math.log(1e-7) - math.log(1 - 1e-7)) / 2)
