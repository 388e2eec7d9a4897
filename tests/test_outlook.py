"""Forecast by plan, plan sequences and calibrated scores against plain computations.
Scores and plan changes written out here are made up."""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from mrrkit.operators import evaluation, plan_moves
from mrrkit.plans import evaluation as score_jobs, snapshot
from mrrkit.plans.inputs import Inputs
from mrrkit.schemas import PLAN_CHANGES

from tests.conftest import table_dir


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def data_dir(request):
    return table_dir(request.param)


def test_forecast_equals_matrix_powers(spark, data_dir):
    t = Inputs(spark, data_dir)
    plans = [r.plan for r in t.plans.collect()]
    changes = defaultdict(dict)
    for r in t.plan_changes.where("plan is not null").collect():
        changes[r.customer_id][r.month] = r.plan
    moves, now, mrr = np.zeros((4, 5)), np.zeros(4), defaultdict(list)
    for r in t.customers.dropDuplicates(["customer_id"]).collect():
        in_force = lambda n: changes[r.customer_id].get(max((m for m in changes[r.customer_id] if m <= f"{n // 12}-{n % 12 + 1:02d}"), default=None), r.plan)
        first = r.signup_date.year * 12 + r.signup_date.month - 1
        last = r.churn_date.year * 12 + r.churn_date.month - 2 if r.churn_date else 2024 * 12 + 11
        for n in range(first, min(last, 2024 * 12 + 10) + 1):
            moves[plans.index(in_force(n)), plans.index(in_force(n + 1)) if n < last else 4] += 1
        if first <= 2024 * 12 + 11 <= last:
            now[plans.index(in_force(2024 * 12 + 11))] += 1
            mrr[in_force(2024 * 12 + 11)].append(r.mrr)
    shares = moves[:, :4] / moves.sum(axis=1, keepdims=True)
    found = {(r.month, r.plan): r for r in snapshot.mrr_state_forecast(spark, data_dir).collect()}
    assert len(found) == 48
    for month in range(1, 13):
        expected = now @ np.linalg.matrix_power(shares, month)
        for plan, customers in zip(plans, expected):
            r = found[f"2025-{month:02d}", plan]
            assert r.expected_customers == pytest.approx(customers)
            assert r.expected_mrr == pytest.approx(customers * np.mean(mrr[plan]))


def common_paths(rows, one_in):
    steps = defaultdict(dict)
    for customer, month, plan in rows:
        if plan is not None:
            steps[customer][month] = plan
    held = Counter()
    for own in steps.values():
        plans = [own[m] for m in sorted(own)]
        path = [p for i, p in enumerate(plans) if i == 0 or p != plans[i - 1]]
        held.update({s for n in range(1, len(path) + 1) for s in combinations(path, n)})
    return {(" > ".join(s), n, n / len(steps)) for s, n in held.items() if n * one_in >= len(steps)}


def test_plan_paths_equal_counting(spark, data_dir):
    changes = Inputs(spark, data_dir).plan_changes
    assert {tuple(r) for r in plan_moves.plan_paths(changes).collect()} == common_paths(changes.collect(), 1000)
    rows = [(f"c{i}", f"2024-{m:02d}", plan) for i in range(9) for m, plan in enumerate("ABBACB"[: i + 1], 1)] + [("d", "2024-01", None)]
    found = plan_moves.plan_paths(spark.createDataFrame(rows, PLAN_CHANGES), 3)
    assert {tuple(r) for r in found.collect()} == common_paths(rows, 3)


def pooled(points):
    """Merges neighbours while the earlier one's mean is the higher one."""
    blocks = []
    for score, labels in sorted(points.items()):
        blocks.append([sum(labels), len(labels), [score]])
        while len(blocks) > 1 and blocks[-2][0] * blocks[-1][1] >= blocks[-1][0] * blocks[-2][1]:
            total, n, scores = blocks.pop()
            blocks[-1] = [blocks[-1][0] + total, blocks[-1][1] + n, blocks[-1][2] + scores]
    return {s: total / n for total, n, scores in blocks for s in scores}


def test_calibrated_scores_equal_pooling_neighbours(spark, data_dir, scratch):
    given, points = Inputs(spark, data_dir).churn_scores.collect(), defaultdict(list)
    for r in given:
        points[r.churn_probability].append(r.churned)
    expected, out = pooled(points), str(scratch / f"calibration-{len(given)}")
    found = score_jobs.calibrated_scores(spark, data_dir, out).collect()
    assert len(found) == len(given)
    for r in found:
        assert r.calibrated_probability == pytest.approx(expected[r.churn_probability])
    report = spark.read.parquet(f"{out}/*/*/report").first()
    assert 0 < report.customers < len(given) and report.error_after is not None


def test_calibration_lowers_the_error_of_shifted_scores(spark):
    rows = [(i % 10 / 10, int(i % 97 < 97 * (i % 10 / 10) ** 2)) for i in range(5000)]
    df = spark.createDataFrame(rows, "churn_probability double, churned int")
    fixed = evaluation.calibrate(evaluation.fit_calibration(df), df)
    before, after = (evaluation.calibration_error(fixed, c).first().error for c in ("churn_probability", "calibrated_probability"))
    assert before > 0.1 and after < 0.01
