"""Training and scoring read the rows of a long history as few times, and with as little work, as they can."""

import hashlib

import numpy as np
import pytest

from scorecraft import CATEGORICAL_FEATURES
from conftest import data_dir
from scorecraft.operators import evidence, metrics, prepare
from scorecraft.operators import scoring as sc
from scorecraft.operators.binning import BinSpec, value_counts
from scorecraft.operators.model import correlations
from scorecraft.plans import training, validation


def card_of(edges):
    levels = [sc.NumericLevel(i, lo, hi, lo, hi, float(i)) for i, (lo, hi) in enumerate(zip(edges, edges[1:]))]
    return sc.Scorecard(1, 0.0, [(0, "x", "numeric", 1.0)], {"x": levels}, medians={"x": 2.5}, methods={"x": "quantile"})


def history(spark, n=400):
    """Made-up applications: younger applicants and grade B default more often."""
    rng = np.random.default_rng(5)
    rows = []
    for i in range(n):
        age, grade = int(rng.integers(20, 60)), "AB"[int(rng.integers(2))]
        bad = int(rng.random() < 0.2 + 0.3 * (grade == "B") + 0.2 * (age < 35))
        rows.append((2001 + i % 3, bad, age, 1000 * age, float(i % 7), 5000 + i, None if i % 9 == 0 else 7.5 + i % 5, 0.1 + i % 4, i % 11,
                     "RENT", "CAR", grade, "N"))
    return spark.createDataFrame(
        rows, "year int, loan_status int, person_age int, person_income long, person_emp_length double, loan_amnt long, "
              "loan_int_rate double, loan_percent_income double, cb_person_cred_hist_length int, person_home_ownership string, "
              "loan_intent string, loan_grade string, cb_person_default_on_file string")


def test_a_value_is_compared_once_with_each_edge(spark):
    card = card_of([0.0, 1.0, 2.0, 3.0, 4.0])
    assert sc._numeric_bin_sql(card, "x").count("`x`") <= 5
    xs = [None, float("nan"), -1.0, 0.0, 0.5, 1.0, 1.5, 4.0, 4.5, float("inf")]
    rows = spark.createDataFrame([(i, x) for i, x in enumerate(xs)], "i int, x double").select(
        "i", sc.numeric_bin(card, "x").alias("b"), sc.training_path_bin(card, "x").alias("t")).orderBy("i").collect()
    assert [r["b"] for r in rows] == [None, None, None, None, 0, 0, 1, 3, None, None]
    assert [r["t"] for r in rows] == [2, 2, None, 0, 0, 0, 1, 3, None, None]


def test_bins_are_counted_from_distinct_values(spark, monkeypatch):
    rows = spark.createDataFrame([(1.0, 0), (2.0, 1), (2.0, 0), (3.0, 1), (None, 1), (float("nan"), 0)], "x double, y int")
    found = evidence.bin_counts(value_counts(rows, ["x"], "y"), {"x": BinSpec("x", "quantile", [1.0, 2.0, 3.0], 2.5, 3)})
    assert sorted(map(tuple, found.select("level", "total", "bad", "good").collect())) == [("0", 3, 1, 2), ("1", 3, 2, 1)]
    counted = []
    inner = evidence.good_bad_counts
    monkeypatch.setattr(evidence, "good_bad_counts", lambda df, levels, label: counted.extend(f for f, _ in levels) or inner(df, levels, label))
    training.fit_woe(history(spark), rebin=True)
    assert counted == list(CATEGORICAL_FEATURES)


def test_correlations_hold_far_from_zero(spark):
    x = np.random.default_rng(3).normal(size=(500, 3)) + [1e6, 0.0, -5.0]
    x[:, 2] += x[:, 1]
    found = correlations(spark.createDataFrame(x.tolist(), "a double, b double, c double"), ["a", "b", "c"], x.mean(axis=0))
    assert found == pytest.approx(np.corrcoef(x.T), abs=1e-9)


def test_only_records_with_a_repeated_key_are_reduced(spark):
    rows = spark.createDataFrame(
        [(1, 1, "a"), (2, 1, "b"), (2, 2, "c"), (3, 1, None), (None, 1, "d"), (None, 3, "e")], "k long, t int, s string")
    reduced = []

    def latest(df):
        reduced.extend(df.collect())
        return prepare.latest_per_key(df, "k", ["t"])

    out = prepare.reduce_repeats(rows, "k", latest)
    assert {tuple(r) for r in out.collect()} == {(1, 1, "a"), (2, 2, "c"), (3, 1, None), (None, 3, "e")}
    assert sorted(r["s"] for r in reduced) == ["b", "c", "d", "e"]


def test_scores_are_counted_once_for_all_checks(spark, monkeypatch):
    counted = []
    inner = metrics.score_counts
    monkeypatch.setattr(metrics, "score_counts", lambda *a: counted.append(1) or inner(*a))
    assert validation.acceptance_gate(spark, data_dir()).count() > 0 and len(counted) == 1
