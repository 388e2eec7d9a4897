"""Bucketed running totals, codes and AUC against brute force."""

from __future__ import annotations

import random

import pytest

from mrrkit.functions.ranking import running_totals
from mrrkit.operators import evaluation


def test_running_totals_match_brute_force(spark):
    rng = random.Random(3)
    rows = [(g, k, rng.randint(0, 5)) for g in ("a", "b") for k in rng.sample(range(10_000), 700)]
    df = spark.createDataFrame(rows, "g string, k long, v long")
    got = {
        (r.g, r.k): (r.cum_v, r.excl_v)
        for r in running_totals(
            running_totals(df, key="k", sums=["v"], group_by=["g"], buckets=16),
            key="k", sums=["v"], group_by=["g"], inclusive=False, buckets=5, prefix="excl_",
        ).collect()
    }
    for g in ("a", "b"):
        total = 0
        for _, k, v in sorted(r for r in rows if r[0] == g):
            assert got[(g, k)] == (total + v, total)
            total += v


def test_auc_with_many_scores_and_ties(spark):
    rng = random.Random(11)
    rows = [(f"C{i}", rng.randint(0, 1), 0, round(rng.random(), 3)) for i in range(2000)]
    df = spark.createDataFrame(rows, "customer_id string, churned int, prediction int, churn_probability double")
    pos = [p for _, y, _, p in rows if y == 1]
    neg = [p for _, y, _, p in rows if y == 0]
    wins = sum(1.0 if a > b else 0.5 if a == b else 0.0 for a in pos for b in neg)
    assert evaluation.roc_auc(df).collect()[0].auc == pytest.approx(wins / (len(pos) * len(neg)))
    curve = evaluation.roc_curve(df).collect()
    assert len(curve) == len({p for *_, p in rows}) + 1
    t = curve[len(curve) // 2].threshold
    assert curve[len(curve) // 2].tpr == pytest.approx(sum(p >= t for p in pos) / len(pos))


def test_auc_is_null_for_one_class(spark):
    df = spark.createDataFrame([("A", 1, 1, 0.4), ("B", 1, 0, 0.2)], "customer_id string, churned int, prediction int, churn_probability double")
    assert evaluation.roc_auc(df).collect()[0].auc is None


def test_histogram_integrates_to_one(spark):
    rng = random.Random(5)
    rows = [(f"C{i}", i % 2, 0, rng.random()) for i in range(500)] + [("Z1", 1, 0, 0.5)]
    df = spark.createDataFrame(rows, "customer_id string, churned int, prediction int, churn_probability double")
    bins = evaluation.score_histogram(df).collect()
    for label in (0, 1):
        mine = [b for b in bins if b.label == label]
        assert len(mine) == 30
        assert sum(b.density * (b.upper - b.lower) for b in mine) == pytest.approx(1.0)
        assert sum(b.n for b in mine) == sum(1 for r in rows if r[1] == label)
    same = spark.createDataFrame([("A", 1, 0, 0.3), ("B", 1, 0, 0.3)], df.schema)
    one = evaluation.score_histogram(same).collect()
    assert one[0].lower == pytest.approx(-0.2) and sum(b.n for b in one) == 2
