"""Hand-worked plan moves and tenure hazards on the nine-customer snapshot."""

from __future__ import annotations

from mrrkit.operators import cohorts, plan_moves
from mrrkit.schemas import PLAN_CHANGES
from tests import worked_data as W

# CUST0008 (two seats from 2024-09, one in 2024-11) moves from Starter to Growth in 2024-10.
CHANGES = [("CUST0008", "2024-09", "Starter"), ("CUST0008", "2024-10", "Growth"), ("CUST0008", "2024-12", None), ("GONE", "2024-10", "Starter")]


def test_moves_are_counted_between_paid_months(spark):
    found = plan_moves.plan_migration_matrix(W.customers(spark), spark.createDataFrame(CHANGES, PLAN_CHANGES))
    october = {tuple(r)[1:] for r in found.where("month = '2024-10'").collect()}
    # CUST0006 still pays in October; CUST0007 stays on Starter with CUST0004.
    assert october == {
        ("Starter", "Growth", 1), ("Starter", "Starter", 2), ("Growth", "Growth", 2), ("Business", "Business", 2), ("Enterprise", "Enterprise", 1)
    }


def test_plan_moves_and_seats_are_told_apart(spark):
    changes = spark.createDataFrame(CHANGES, PLAN_CHANGES)
    one = W.customers(spark).where("customer_id = 'CUST0008'")
    ledger = plan_moves.build_ledger_by_plan(one, W.plans(spark), changes, W.seat_changes(spark))
    assert [(r.month, r.plan, r.mrr, r.event_type) for r in ledger.orderBy("month").collect()] == [
        ("2024-09", "Starter", 98, "new"), ("2024-10", "Growth", 298, "expansion"), ("2024-11", "Growth", 149, "contraction"), ("2024-12", "Growth", 298, "expansion")
    ]
    causes = {tuple(r) for r in plan_moves.mrr_change_causes(ledger).collect()}
    assert causes == {("2024-10", 200, 0, 0, 0), ("2024-11", 0, 0, 0, 149), ("2024-12", 0, 0, 149, 0)}


def test_active_customers_leave_the_risk_set_uncounted(spark):
    found = cohorts.churn_hazard_by_tenure(W.customers(spark)).where("plan = 'Growth'").orderBy("tenure_months")
    assert [tuple(r)[1:] for r in found.collect()] == [(3, 3, 0, 0.0, 1.0), (4, 2, 1, 0.5, 0.5), (6, 1, 0, 0.0, 0.5)]
