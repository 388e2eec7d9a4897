"""The published ledger: same rows, fewer shuffles."""

from __future__ import annotations

from mrrkit.operators import revenue
from mrrkit.plans import published
from mrrkit.plans.inputs import Inputs
from mrrkit.plans.published import publish_ledger

from tests.conftest import assert_same_rows, table_dir


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_distinct_rows_of_the_published_ledger_need_no_shuffle(spark, scratch):
    raw = Inputs(spark, table_dir("odd")).mrr_events
    ledger = publish_ledger(spark, table_dir("odd"), "ledger_for_plans", str(scratch))
    assert "Exchange" in plan_of(raw.distinct())
    by_month = ledger.distinct().groupBy("customer_id", "month").sum("mrr")
    assert "Exchange" not in plan_of(by_month)
    assert_same_rows(ledger.collect(), raw.distinct().collect(), raw.columns)


def test_publishing_again_replaces_the_rows(spark, scratch):
    for folder in ("odd", "sf0.001"):
        ledger = publish_ledger(spark, table_dir(folder), "ledger_again", str(scratch), bucket_bytes=20_000)
        raw = Inputs(spark, table_dir(folder)).mrr_events
        found, expected = revenue.net_revenue_retention(ledger), revenue.net_revenue_retention(raw)
        assert_same_rows(found.collect(), expected.collect(), expected.columns)


def test_buckets_stay_small_as_the_ledger_grows(spark, scratch, monkeypatch):
    monkeypatch.setattr(published, "data_bytes", lambda spark, path: 160 << 20)
    publish_ledger(spark, table_dir("odd"), "ledger_in_buckets", str(scratch))
    facts = {r.col_name: r.data_type for r in spark.sql("DESCRIBE EXTENDED ledger_in_buckets").collect()}
    assert int(facts["Num Buckets"]) == 20
