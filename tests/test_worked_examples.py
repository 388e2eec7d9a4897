"""Hand-worked results on a nine-customer snapshot and six scores."""

from __future__ import annotations

import datetime as dt

import pytest

from mrrkit.schemas import BUILT_LEDGER
from mrrkit.schemas import MRR_EVENTS
from mrrkit.operators import cohorts, customers, evaluation, ledger, revenue, segments, summary
from tests import worked_data as W


@pytest.fixture(scope="module")
def snapshot(spark):
    return W.customers(spark)


@pytest.fixture(scope="module")
def built(spark, snapshot):
    return ledger.build_mrr_events(snapshot, W.plans(spark), seat_changes=W.seat_changes(spark)).cache()


def rows_by(df, key):
    return {r[key]: r for r in df.collect()}


def test_segments(snapshot):
    got = {r.customer_id: r.segment for r in segments.customer_segments(snapshot).collect()}
    assert got == W.expected_segments()


def test_segment_totals(snapshot):
    rows = lambda df: {tuple(r) for r in df.collect()}
    assert rows(segments.segment_distribution(snapshot)) == {
        ("Early Churn", 2, 22.2), ("Loyal", 2, 22.2), ("Active", 1, 11.1), ("At Risk", 1, 11.1),
        ("Champion", 1, 11.1), ("Lost", 1, 11.1), ("New", 1, 11.1),
    }
    assert rows(segments.segment_mrr(snapshot)) == {
        ("Loyal", 2147, 2.147), ("Champion", 399, 0.399), ("New", 298, 0.298), ("Active", 49, 0.049), ("At Risk", 49, 0.049)
    }
    assert rows(segments.segment_by_plan(snapshot).where("segment in ('Loyal', 'Early Churn')")) == {
        ("Loyal", "Enterprise", 1, 1998, 1998), ("Loyal", "Growth", 1, 149, 149),
        ("Early Churn", "Starter", 1, 49, 0), ("Early Churn", "Business", 1, 798, 0),
    }


def test_revenue_ratios_cover_the_ledgers_own_months(spark):
    rows = [("A", "2024-12", 100), ("B", "2024-12", 50), ("A", "2025-01", 80), ("C", "2025-01", 30)]
    ledger_rows = spark.createDataFrame([(c, m, "Starter", None, v, "recurring", None) for c, m, v in rows], MRR_EVENTS)
    retention = {r.month: tuple(r)[1:] for r in revenue.gross_revenue_retention(ledger_rows).collect()}
    assert retention == {"2024-12": (0, 0, None), "2025-01": (150, 80, 53.3)}
    quick = {r.month: tuple(r)[1:] for r in revenue.quick_ratio(ledger_rows).collect()}
    assert quick == {"2024-12": (150, 0, None), "2025-01": (30, 70, 30 / 70)}


def test_built_ledger(built):
    assert built.count() == 60
    c3 = built.where("customer_id = 'CUST0003'").collect()
    assert [(r.month, r.event_type, r.mrr) for r in c3] == [("2024-01", "churned", 0)]
    c6 = built.where("customer_id = 'CUST0006'").orderBy("month").collect()
    assert [(r.event_type, r.mrr) for r in c6] == [
        ("new", 447), ("expansion", 596), ("contraction", 447), ("recurring", 447), ("churned", 0)
    ]
    c7 = built.where("customer_id = 'CUST0007'").collect()
    assert {r.mrr for r in c7} == {49}


def test_mrr_summary(built):
    got = rows_by(revenue.mrr_summary(built), "month")
    assert len(got) == 12
    expected = {
        "2024-01": (0, 2446, 0, 0, 0, 2446, 4),
        "2024-08": (2595, 0, 596, 0, 0, 3191, 5),
        "2024-09": (2595, 1145, 0, 447, 0, 4187, 8),
        "2024-11": (3442, 0, 0, 149, 0, 3591, 8),
        "2024-12": (2644, 0, 298, 0, 0, 2942, 7),
    }
    for month, values in expected.items():
        assert tuple(got[month])[1:] == values
    months = [r.month for r in revenue.mrr_summary(built).collect()]
    assert months == sorted(months)


def test_net_revenue_retention(built):
    nrr = revenue.net_revenue_retention(built).collect()
    assert len(nrr) == 11 and "2024-12" not in {r.month for r in nrr}
    got = {r.month: (r.starting_mrr, r.ending_mrr, r.nrr_pct) for r in nrr}
    assert got["2024-07"] == (3042, 3191, 104.9)
    assert got["2024-08"] == (3191, 3042, 95.3)
    assert got["2024-10"] == (4187, 3591, 85.8)
    assert got["2024-11"] == (3591, 2942, 81.9)
    others = {m: v[2] for m, v in got.items() if m not in {"2024-07", "2024-08", "2024-10", "2024-11"}}
    assert set(others.values()) == {100.0}


def test_churn_by_plan_rounding_and_null_ltv(snapshot):
    rows = customers.churn_by_plan(snapshot).collect()
    assert [r.plan for r in rows] == ["Starter", "Growth", "Business", "Enterprise"]
    got = {r.plan: tuple(r)[1:] for r in rows}
    assert got["Starter"] == (3, 1, 33.33, 5.3, 49.0, 147.0)
    assert got["Growth"] == (3, 1, 33.33, 4.3, 298.0, 894.0)
    assert got["Business"] == (2, 1, 50.0, 7.5, 599.0, 1197.0)  # 598.5 rounds up
    assert got["Enterprise"] == (1, 0, 0.0, 11.0, 1998.0, None)


def test_channel_performance_order(snapshot):
    rows = customers.channel_performance(snapshot).collect()
    assert [(r.channel, r.total_revenue_generated) for r in rows] == [
        ("Partner", 21978), ("Referral", 4984), ("Direct", 2682), ("Paid Search", 2443), ("Organic", 1433)
    ]


def test_cohort_retention_is_a_histogram(snapshot):
    rows = cohorts.cohort_retention(snapshot).where("cohort_month = '2024-01'").collect()
    assert [(r.months_since_signup, r.customers_remaining, r.retention_rate_pct) for r in rows] == [
        (1, 1, 100.0), (11, 2, 200.0), (12, 1, 100.0)
    ]


def test_cohort_survival_without_censoring(snapshot):
    rows = cohorts.cohort_survival(snapshot).where("cohort = '2024-01'").orderBy("month").collect()
    assert [r.retention for r in rows] == [1.0] + [0.75] * 10 + [0.25, 0.0]


def test_channel_flags(snapshot):
    rows = rows_by(customers.channel_flags(snapshot), "channel")
    assert [c for c, r in rows.items() if r.longest_tenure] == ["Partner"]
    assert sorted(c for c, r in rows.items() if r.above_median_churn) == ["Direct", "Paid Search"]


def test_peak_month_tie_goes_to_earliest(built):
    row = revenue.peak_mrr_month(built).collect()[0]
    assert str(row.month_dt) == "2024-09-01"


def test_executive_summary(snapshot, spark):
    row = summary.executive_summary(snapshot, W.scores(spark)).collect()[0]
    assert (row.total_customers, row.active_customers, row.total_mrr) == (9, 6, 2942)
    assert row.churn_rate == pytest.approx(1 / 3)
    assert row.avg_ltv == pytest.approx(33520 / 9)
    assert row.model_auc == pytest.approx(6.5 / 9)


def test_auc_counts_ties_half(spark):
    assert evaluation.roc_auc(W.scores(spark)).collect()[0].auc == pytest.approx(6.5 / 9)


def test_classification_report(spark):
    rows = rows_by(evaluation.classification_report(W.scores(spark)), "label")
    for label in ("0", "1"):
        assert rows[label].precision == pytest.approx(2 / 3)
        assert rows[label].recall == pytest.approx(2 / 3)
        assert rows[label].f1 == pytest.approx(2 / 3)
        assert rows[label].support == 3
    assert rows["accuracy"].f1 == pytest.approx(2 / 3) and rows["accuracy"].precision is None
    assert [r.label for r in evaluation.classification_report(W.scores(spark)).collect()] == [
        "0", "1", "accuracy", "macro avg", "weighted avg"
    ]


def test_roc_curve(spark):
    rows = evaluation.roc_curve(W.scores(spark)).collect()
    assert rows[0].threshold is None
    points = [(r.fpr, r.tpr) for r in rows]
    expected = [(0, 0), (0, 1 / 3), (1 / 3, 2 / 3), (2 / 3, 2 / 3), (2 / 3, 1), (1, 1)]
    assert points == [pytest.approx(p) for p in expected]


def test_unknown_plan_fails(spark, snapshot):
    only_three = spark.createDataFrame(W.PLAN_ROWS[:3], "plan string, price bigint")
    with pytest.raises(Exception, match="plan missing"):
        ledger.build_mrr_events(snapshot, only_three).collect()


def test_repeated_rows_change_nothing(spark, snapshot, built):
    doubled = snapshot.unionByName(snapshot.where("customer_id in ('CUST0001', 'CUST0006')"))
    assert customers.churn_by_plan(doubled).collect() == customers.churn_by_plan(snapshot).collect()
    ledger_twice = built.unionByName(built.where("month = '2024-09'"))
    assert revenue.mrr_summary(ledger_twice).collect() == revenue.mrr_summary(built).collect()


def test_null_event_type_counts_in_total_only(spark, built):
    # A made-up ledger row without an event type.
    extra = spark.createDataFrame([("CUST0099", "2024-09", "Starter", None, 1000, None)], BUILT_LEDGER)
    row = rows_by(revenue.mrr_summary(built.unionByName(extra)), "month")["2024-09"]
    assert row.total_mrr == 4187 + 1000
    assert row.recurring_mrr + row.new_mrr + row.expansion_mrr + row.contraction_mrr == 4187
    assert row.active_customers == 9


def test_signup_after_snapshot_has_no_ledger_rows(spark, snapshot):
    late = spark.createDataFrame(
        [("CUST0010", W.D(2025, 1, 5), None, "Starter", None, None, 1, 49, -1, 0, None, None)], snapshot.schema
    )
    assert ledger.month_spine(late).count() == 0
    lifecycle = customers.customer_lifecycle(late).collect()[0]
    assert lifecycle.tenure_months == -1 and lifecycle.churned == 0


def test_cohort_ages_are_worked_out_after_the_sums(spark, capsys):
    events = spark.createDataFrame([("CUST0001", "2024-02", "Business", "Referral", 399, "new", dt.datetime(2024, 3, 1))], MRR_EVENTS)
    cohorts.cohort_revenue_retention(W.customers(spark), events).explain(extended=True)
    plan = capsys.readouterr().out.partition("== Optimized Logical Plan ==")[2].partition("== Physical Plan ==")[0]
    assert "months_between" in plan and plan.rindex("months_between") < plan.index("Join")
