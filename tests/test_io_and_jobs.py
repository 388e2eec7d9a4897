"""CSV round trips, ingest checks, stored ledger jobs and SQL views."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from mrrkit.operators import customers as customer_ops
from mrrkit.operators import revenue
from mrrkit.plans import export, ledger, views
from mrrkit.plans.inputs import Inputs
from mrrkit.schemas import CUSTOMERS, MRR_EVENTS
from mrrkit.sources import ingest
from mrrkit.sources.csv_io import read_csv, write_csv
from mrrkit.sources.tables import read_mrr_events

from tests.conftest import table_dir

D = dt.date


def test_csv_round_trip_keeps_every_value(spark, scratch):
    # Made-up customers with awkward text: commas, quotes, a line break,
    # spaces at the ends, accents, an empty string and nulls.
    rows = [
        ("CUST000001", D(2022, 1, 1), None, "Starter", "Organic", 'Media, "Print"', 1, 49, 35, 0, None, "US"),
        ("CUST000002", D(2023, 5, 2), D(2024, 1, 26), "Growth", None, "Fintech ", 2, 298, 9, 1, -5, None),
        ("CUST000003", D(2024, 2, 3), None, "Business", "Partner", "Éducation\nen ligne", 3, 1197, 10, 0, 7, "FR"),
        ("CUST000004", D(2024, 2, 3), None, "Business", "Partner", "", 3, 1197, 10, 0, 7, " UK"),
    ]
    df = spark.createDataFrame(rows * 2, CUSTOMERS)
    path = str(scratch / "csv-customers")
    assert write_csv(df.limit(1), path) == 1
    assert write_csv(df, path) == 8  # replaces the earlier output
    back = read_csv(spark, path, CUSTOMERS).collect()
    assert Counter(map(tuple, back)) == Counter(map(tuple, df.collect()))


def test_csv_round_trip_of_ledger_timestamps(spark, scratch):
    events = Inputs(spark, table_dir("odd")).mrr_events
    path = str(scratch / "csv-ledger")
    assert write_csv(events, path) == events.count()
    back = read_csv(spark, path, MRR_EVENTS)
    assert back.exceptAll(events).count() == 0 and events.exceptAll(back).count() == 0


def test_csv_export_job(spark, scratch):
    out = str(scratch / "export")
    first = {r.table: r.rows for r in export.csv_export(spark, table_dir("sf0.001"), out).collect()}
    second = {r.table: r.rows for r in export.csv_export(spark, table_dir("sf0.001"), out).collect()}
    t = Inputs(spark, table_dir("sf0.001"))
    assert first == second == {"customers": t.customers.count(), "mrr_events": t.mrr_events.count()}


def test_customer_rules(spark):
    # Made-up snapshot rows, each breaking a different rule.
    rows = [
        ("OK", D(2024, 1, 1), None, "Starter", "Organic", "SaaS", 2, 98, 11, 0, 10, "US"),
        ("FLAG", D(2024, 1, 1), None, "Starter", "Organic", "SaaS", 1, 49, 11, 1, 10, "US"),
        ("PLAN", D(2024, 1, 1), None, "Gold", "Organic", "SaaS", 1, 49, 11, 0, 10, "US"),
        ("MRR", D(2024, 1, 1), D(2024, 3, 1), "Growth", "Organic", "SaaS", 2, 100, 2, 1, 10, "US"),
    ]
    plans = spark.createDataFrame([("Starter", 49), ("Growth", 149)], "plan string, price bigint")
    checked = ingest.check_customers(spark.createDataFrame(rows + rows[:1], CUSTOMERS), plans)
    assert [r.customer_id for r in ingest.clean_customers(checked).collect()] == ["OK"]
    broken = {(r.customer_id, r.rule) for r in ingest.customer_violations(checked).collect()}
    assert broken == {("FLAG", "churn_flag_mismatch"), ("PLAN", "unknown_plan"), ("MRR", "mrr_mismatch")}


def test_ledger_rules(spark):
    ts = dt.datetime(2024, 2, 3)
    # Made-up ledger: A has a copied row, a gap and a churn before its last month;
    # B has two different rows in one month, a churn with MRR and an untyped row.
    rows = [
        ("A", "2024-01", "Starter", None, 49, "new", ts),
        ("A", "2024-01", "Starter", None, 49, "new", ts),
        ("A", "2024-02", "Starter", None, 0, "churned", ts),
        ("A", "2024-05", "Starter", None, 49, "recurring", ts),
        ("B", "2024-01", "Growth", "Direct", 149, "new", ts),
        ("B", "2024-01", "Growth", "Direct", 298, "new", ts),
        ("B", "2024-02", "Growth", "Direct", 149, None, ts),
        ("B", "2024-03", "Growth", "Direct", 5, "churned", ts),
    ]
    got = {tuple(r) for r in ingest.ledger_violations(spark.createDataFrame(rows, MRR_EVENTS)).collect()}
    assert got == {
        ("A", "2024-01", "repeated_row"),
        ("A", "2024-02", "churn_not_last"),
        ("A", "2024-03", "gap"),
        ("A", "2024-04", "gap"),
        ("B", "2024-01", "repeated_key"),
        ("B", "2024-02", "null_event_type"),
        ("B", "2024-03", "churn_nonzero"),
    }


def test_ledger_build_and_month_refresh_are_idempotent(spark, scratch):
    data_dir = table_dir("sf0.001")
    out = str(scratch / "ledger-jobs")
    built = ledger.ledger_build(spark, data_dir, out)
    before = Counter(map(tuple, built.collect()))
    december = Counter(map(tuple, ledger.ledger_month_refresh(spark, data_dir, "2024-12", out).collect()))
    again = Counter(map(tuple, ledger.ledger_month_refresh(spark, data_dir, "2024-12", out).collect()))
    stored = ledger.read_built_ledger(spark, ledger.ledger_location(spark, data_dir, out))
    assert Counter(map(tuple, stored.collect())) == before
    assert december == again == Counter(r for r in before.elements() if r[1] == "2024-12")


def test_refresh_empties_a_month_without_rows(spark, scratch):
    data_dir, out = str(scratch / "no-churn"), str(scratch / "ledger-emptied")
    t = Inputs(spark, table_dir("sf0.001"))
    t.customers.where("churned = 0").write.parquet(f"{data_dir}/customers.parquet")
    t.plans.write.parquet(f"{data_dir}/plans.parquet")
    t.seat_changes.write.parquet(f"{data_dir}/seat_changes.parquet")
    before = ledger.ledger_build(spark, data_dir, out).where("month <> '2024-12'").count()
    # As of a day before the month, nobody is billed in it.
    assert ledger.ledger_month_refresh(spark, data_dir, "2024-12", out, dt.date(2024, 11, 30)).count() == 0
    stored = ledger.read_built_ledger(spark, ledger.ledger_location(spark, data_dir, out))
    assert stored.count() == before


def test_ledger_csv_without_load_times(spark, scratch):
    events = Inputs(spark, table_dir("sf0.001")).mrr_events.drop("loaded_at")
    write_csv(events, str(scratch / "six-columns" / "mrr_events.csv"))
    back = read_mrr_events(spark, str(scratch / "six-columns"), "csv")
    assert back.columns == MRR_EVENTS.fieldNames() and back.where("loaded_at is not null").count() == 0
    assert Counter(map(tuple, back.drop("loaded_at").collect())) == Counter(map(tuple, events.collect()))


def test_views_answer_sql(spark):
    t = Inputs(spark, table_dir("sf0.001"))
    counts = {r.view_name: r.row_count for r in views.metric_views(spark, table_dir("sf0.001")).collect()}
    assert counts["mrr_summary"] == revenue.mrr_summary(t.mrr_events).count()
    via_sql = spark.sql("SELECT * FROM churn_by_plan ORDER BY avg_mrr, plan").collect()
    assert via_sql == customer_ops.churn_by_plan(t.customers).collect()
    assert spark.sql("SELECT count(*) AS n FROM customers").collect()[0].n == t.customers.count()


def test_results_do_not_depend_on_partitioning(spark):
    t = Inputs(spark, table_dir("sf0.001"))
    one = revenue.mrr_bridge(t.mrr_events.repartition(1)).collect()
    many = revenue.mrr_bridge(t.mrr_events.repartition(13, "month")).collect()
    assert one == many
    for r in one:
        assert r.closing_mrr == r.opening_mrr + r.new_mrr + r.expansion_mrr - r.contraction_mrr - r.churned_mrr


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_summary_parts_add_up(spark, folder):
    t = Inputs(spark, table_dir(folder))
    summary = {r.month: r for r in revenue.mrr_summary(t.mrr_events).collect()}
    trend = {r.month: r.mrr for r in revenue.mrr_trend(t.mrr_events).collect()}
    untyped = {
        r.month: r.m
        for r in t.mrr_events.distinct().where(F.col("event_type").isNull()).groupBy("month").agg(F.sum("mrr").alias("m")).collect()
    }
    for month, r in summary.items():
        parts = r.recurring_mrr + r.new_mrr + r.expansion_mrr + r.contraction_mrr + r.churned_mrr
        assert parts + untyped.get(month, 0) == r.total_mrr
        assert trend.get(month, 0) == r.total_mrr - r.churned_mrr - untyped.get(month, 0)


def test_lifecycle_reproduces_snapshot(spark):
    c = Inputs(spark, table_dir("sf0.01")).customers
    recomputed = customer_ops.customer_lifecycle(c)
    stored = c.select("customer_id", "churned", "tenure_months").distinct()
    assert recomputed.exceptAll(stored).count() == 0 and stored.exceptAll(recomputed).count() == 0


def test_ingest_flags_every_broken_churn_flag(spark):
    t = Inputs(spark, table_dir("odd"))
    checked = ingest.check_customers(t.customers, t.plans)
    flagged = {
        r.customer_id for r in ingest.customer_violations(checked).where("rule = 'churn_flag_mismatch'").collect()
    }
    u = t.customers.distinct()
    expected = {
        r.customer_id
        for r in u.where("(churned = 1 AND churn_date IS NULL) OR (churned = 0 AND churn_date IS NOT NULL)").collect()
    }
    assert flagged == expected and len(expected) > 0
