"""Change of pace in MRR growth and the tenure model. Series and customers here are
made up."""

from __future__ import annotations

import datetime as dt
import math
import random
from itertools import combinations

import numpy as np
import pytest

from mrrkit.functions.months import calendar_months
from mrrkit.operators import level_shifts, tenure
from mrrkit.operators.level_shifts import PENALTY, best_segments
from mrrkit.plans import revenue as revenue_jobs
from mrrkit.schemas import CUSTOMERS, MRR_EVENTS

from tests.conftest import table_dir


def exhaustive(x):
    price = PENALTY * math.log(len(x)) * np.mean(np.diff(x) ** 2) / 2
    options = []
    for k in range(len(x)):
        for cuts in combinations(range(1, len(x)), k):
            starts = [0, *cuts]
            spread = sum(((x[a:b] - x[a:b].mean()) ** 2).sum() for a, b in zip(starts, [*cuts, len(x)]))
            options.append((round(spread + k * price, 6), k, starts))
    return min(options)[2]


def test_segments_equal_trying_every_division():
    rng = random.Random(2)
    for _ in range(60):
        level = rng.choice([0, 3, 40])
        x = np.array([rng.randrange(5) + (level if i > 5 else 0) for i in range(11)], float)
        assert best_segments(x) == exhaustive(x)
    assert best_segments(np.full(35, 7.0)) == [0]


def test_a_planted_shift_is_found_in_its_group_alone(spark):
    months = spark.range(1).select(calendar_months("2022-01", "2024-12")).first()[0]
    loaded = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    rows = []
    for i, month in enumerate(months):
        steady, faster = 1000 + 10 * i, 500 + 10 * i + 90 * max(0, i - 19) + i % 2
        rows += [("a", month, "Growth", "Direct", steady, "new", loaded), ("b", month, "Growth", None, faster - 5, "new", loaded), ("c", month, "Growth", None, 5, "new", loaded)]
    found = level_shifts.mrr_level_shifts(spark.createDataFrame(rows + rows[:9], MRR_EVENTS)).collect()
    assert [tuple(r)[:3] for r in found] == [("Growth", None, months[20])]
    assert found[0].change_before == pytest.approx(10, abs=0.1) and found[0].change_after == pytest.approx(100, abs=0.1)
    assert level_shifts.mrr_level_shifts(spark.createDataFrame([], MRR_EVENTS)).count() == 0


def test_shifts_of_a_whole_ledger(spark):
    found = revenue_jobs.mrr_level_shifts(spark, table_dir("sf0.001"))
    assert all("2022-03" <= r.month <= "2024-12" and r.change_before != r.change_after for r in found.collect())


def test_tenure_model_recovers_what_the_customers_were_drawn_from(spark):
    rng = np.random.default_rng(3)
    factor = {"Starter": 1.0, "Growth": 2.0, "Organic": 1.0, "Direct": 0.5, None: 1.5}
    rows = []
    for i in range(12_000):
        plan, channel = ("Starter", "Growth")[i % 2], ("Organic", "Direct", None)[i % 3]
        months = 400 * factor[plan] * factor[channel] * rng.weibull(1.4)
        churned = months < 900
        rows.append((f"c{i}", plan, channel, max(1, round(min(months, 900))), int(churned)))
    rows += [(f"x{i}", "Free", "Organic", 5, 0) for i in range(4)] + [("y", "Growth", "Direct", 0, 1), rows[0]]
    full = [{"customer_id": c, "plan": p, "channel": h, "tenure_months": t, "churned": d} for c, p, h, t, d in rows]
    df = spark.createDataFrame([[r.get(f.name) for f in CUSTOMERS] for r in full], "struct<" + ",".join(f"{f.name}:{f.dataType.simpleString()}" for f in CUSTOMERS) + ">")
    found = {(r.factor, r.value): r for r in tenure.tenure_regression(df).collect()}
    assert found["plan", "Free"].time_ratio is None and found["plan", "Free"].customers == 4
    assert found["plan", "Starter"].time_ratio == found["channel", "Organic"].time_ratio == 1
    for group, expected in (("plan", "Growth"), 2.0), (("channel", "Direct"), 0.5), (("channel", None), 1.5):
        assert found[group].time_ratio == pytest.approx(expected, rel=0.06)
    assert sum(r.customers for (f, _), r in found.items() if f == "plan") == 12_004
