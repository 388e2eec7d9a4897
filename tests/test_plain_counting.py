"""Metrics of the snapshot and the ledger against plain counting in Python."""

from __future__ import annotations

from collections import defaultdict
from statistics import fmean

import pytest

from mrrkit.plans import revenue, snapshot
from mrrkit.plans.inputs import Inputs

from tests.conftest import assert_same_rows, table_dir


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def data(request, spark):
    folder = table_dir(request.param)
    t = Inputs(spark, folder)
    return folder, list({r.customer_id: r for r in t.customers.collect()}.values()), list(set(t.mrr_events.collect())), {r.plan: r.price for r in t.plans.collect()}


def grouped(rows, *keys):
    out = defaultdict(list)
    for r in rows:
        out[tuple(k(r) if callable(k) else r[k] for k in keys)].append(r)
    return out


def check(df, expected, columns):
    assert set(columns) <= set(df.columns)
    assert_same_rows(df.select(*columns).collect(), expected, columns)


def test_customers_one_by_one(spark, data):
    folder, customers, _, price = data
    check(snapshot.customer_lifetime_value(spark, folder), [(c.customer_id, c.mrr * c.tenure_months) for c in customers], ["customer_id", "ltv"])
    check(snapshot.price_subscriptions(spark, folder), [(c.customer_id, price[c.plan] * c.seats) for c in customers], ["customer_id", "mrr"])
    check(snapshot.cohort_base(spark, folder), [(c.customer_id, f"{c.signup_date:%Y-%m}") for c in customers], ["customer_id", "cohort_month"])


def test_customers_by_plan_and_channel(spark, data):
    folder, customers, _, _ = data
    pairs = [(*k, fmean(c.churned for c in g)) for k, g in grouped(customers, "plan", "channel").items()]
    check(snapshot.churn_by_plan_channel(spark, folder), pairs, ["plan", "channel", "churn_rate"])
    profile = snapshot.dataset_profile(spark, folder).first()
    assert (profile.customers, profile.active_mrr) == (len(customers), sum(c.mrr for c in customers if c.churned == 0))
    assert profile.churn_rate == pytest.approx(fmean(c.churned for c in customers))


def test_ledger_by_month(spark, data):
    folder, _, rows, _ = data
    paid = lambda r: r.event_type not in (None, "churned")
    billable = [r for r in rows if paid(r)]
    people = lambda g: len({r.customer_id for r in g})
    total = lambda g: sum(r.mrr for r in g)
    assert revenue.billable_events(spark, folder).count() == len(billable)
    check(revenue.mrr_trend_by_plan(spark, folder), [(*k, total(g), people(g)) for k, g in grouped(billable, "plan", "month").items()], ["plan", "month", "mrr", "customers"])
    check(revenue.arpa_trend(spark, folder), [(*k, total(g) / people(g)) for k, g in grouped(billable, "month").items()], ["month", "arpa"])
    typed = [r for r in rows if r.event_type is not None]
    check(revenue.mrr_by_event_type(spark, folder), [(*k, total(g)) for k, g in grouped(typed, "month", "event_type").items()], ["month", "event_type", "mrr"])
    profile = [(*k, len(g), people(g), len({r.month for r in g}), total(g)) for k, g in grouped(rows, "event_type").items()]
    check(revenue.ledger_profile(spark, folder), profile, ["event_type", "rows", "customers", "months", "mrr"])
    kpis = [(*k, total(g), people(g), total(filter(paid, g))) for k, g in grouped(rows, "month").items()]
    check(revenue.monthly_kpis(spark, folder), kpis, ["month", "total_mrr", "active_customers", "billable_mrr"])


def test_ledger_from_month_to_month(spark, data):
    folder, _, rows, _ = data
    levels = {k: sum(r.mrr for r in g) for k, g in grouped(rows, "customer_id", "month").items()}
    months = [f"{y}-{m:02d}" for y in (2022, 2023, 2024) for m in range(1, 13)]
    churn = []
    for before, month in zip(months, months[1:]):
        paying = [c for (c, m), mrr in levels.items() if m == before and mrr > 0]
        gone = sum(levels.get((c, month), 0) == 0 for c in paying)
        churn.append((month, len(paying), gone, gone / len(paying) if paying else None))
    check(revenue.monthly_churn_rate(spark, folder), churn, ["month", "starting_customers", "churned_customers", "churn_rate"])

    moves = []
    for (customer,), own in grouped([(*k, v) for k, v in levels.items()], 0).items():
        last = 0
        for _, month, mrr in sorted(own):
            kind = "new" if last == 0 else "expansion" if mrr > last else "contraction" if mrr < last else "recurring"
            moves.append((customer, month, mrr, kind))
            last = mrr
    check(revenue.classify_movements(spark, folder), moves, ["customer_id", "month", "mrr", "event_type"])

    by_month, pairs = grouped(rows, "customer_id", "month"), []
    for (customer, month), own in by_month.items():
        following = by_month.get((customer, months[months.index(month) + 1]), []) if month != months[-1] else []
        joined = [(a.mrr, b.mrr) for a in own if a.event_type not in (None, "churned") for b in following]
        if joined:
            pairs.append((customer, month, sum(a for a, _ in joined), sum(b for _, b in joined)))
    check(revenue.next_month_pairs(spark, folder), pairs, ["customer_id", "month", "starting_mrr", "ending_mrr"])


def test_retention_by_plan_reads_the_ledger_once(spark, data):
    plan = revenue.net_revenue_retention_by_plan(spark, data[0])._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 1 and "Join" not in plan
