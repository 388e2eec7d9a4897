"""The churn forecast, the whole analysis in one run, restatements and spells. Ledger
rows written out here are made up."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from mrrkit.operators import evaluation, forecast, model, revenue, spells
from mrrkit.plans import analysis, forecast as forecast_jobs, model as model_jobs, revenue as revenue_jobs, snapshot
from mrrkit.plans.inputs import Inputs
from mrrkit.schemas import MRR_EVENTS

from tests.conftest import assert_same_rows, table_dir

TINY = model.GbtParams(trees=3)


@pytest.fixture(scope="module")
def data_dir():
    return table_dir("sf0.001")


def ledger(spark, rows):
    day = lambda text: dt.datetime.fromisoformat(f"{text}T12:00:00+00:00")
    return spark.createDataFrame([(c, m, plan, "Direct", mrr, "recurring", day(loaded)) for c, m, plan, mrr, loaded in rows], MRR_EVENTS)


def test_examples_by_hand(spark):
    rows = [("a", "2024-01", "Growth", 100, "2024-02-01"), ("a", "2024-02", "Growth", 150, "2024-03-01"), ("a", "2024-04", "Starter", 50, "2024-05-01")]
    rows += [("b", "2024-03", "Other", 10, "2024-04-01"), ("b", "2024-04", "Other", 0, "2024-05-01"), ("b", "2024-03", "Growth", 20, "2024-04-01")]
    found = {(r.customer_id, r.month): r for r in forecast.forecast_examples(ledger(spark, rows + rows[:1])).collect()}
    names = ("mrr", "plan_tier", "rows", "months_known", "months_paid", "months_missing", "last_change", "rises", "falls", "months_since_change", "lost")
    assert {k: tuple(r[n] for n in names) for k, r in found.items()} == {
        ("a", "2024-01"): (100, 2, 1, 0, 1, 0, 0, 0, 0, 0, 0),
        ("a", "2024-02"): (150, 2, 1, 1, 2, 0, 50, 1, 0, 0, 1),
        ("a", "2024-04"): (50, 1, 1, 3, 3, 1, -100, 1, 1, 0, None),
        ("b", "2024-03"): (30, 2, 2, 0, 1, 0, 0, 0, 0, 0, 1),
    }


def test_later_rows_change_no_earlier_feature(spark, data_dir):
    events = Inputs(spark, data_dir).mrr_events
    features = lambda e: {(r.customer_id, r.month): tuple(r) for r in forecast.forecast_examples(e).where("month <= '2023-06'").drop("lost").collect()}
    known = features(events.where("month <= '2023-06'"))
    invented = events.where("month > '2023-06'").withColumns({"mrr": F.col("mrr") * 7, "plan": F.lit("Another"), "channel": F.lit("Another")})
    assert known and known == features(events) == features(events.where("month <= '2023-06'").union(invented))


def test_forecast_run(spark, data_dir, scratch):
    out = str(scratch / "forecast")
    found = {r.customer_id: r for r in forecast_jobs.churn_forecast_run(spark, data_dir, out, TINY).collect()}
    events = Inputs(spark, data_dir).mrr_events
    last = {r.customer_id: r.mrr for r in events.distinct().where("month = '2024-12'").groupBy("customer_id").agg(F.sum("mrr").alias("mrr")).where("mrr > 0").collect()}
    assert {c: r.mrr for c, r in found.items()} == last
    assert all(0 <= r.churn_probability <= 1 for r in found.values())
    report = forecast_jobs.forecast_report(spark, data_dir, out).first()
    churn = {r.month: r for r in revenue.monthly_churn_rate(events).collect()}
    tested = [churn[m] for m in ("2024-10", "2024-11", "2024-12")]
    assert (report.test_examples, report.test_lost) == (sum(r.starting_customers for r in tested), sum(r.churned_customers for r in tested))
    assert report.train_examples == sum(r.starting_customers for m, r in churn.items() if m < "2024-10")


def test_forecast_of_a_young_ledger(spark, scratch):
    rows = [("a", m, "Growth", 5, "2024-06-01") for m in ("2024-01", "2024-02")]
    ledger(spark, rows).write.parquet(str(scratch / "young" / "mrr_events.parquet"))
    found = forecast_jobs.churn_forecast_run(spark, str(scratch / "young"), str(scratch / "young-out"), TINY).collect()
    assert [tuple(r) for r in found] == [("a", 5, None)]


def test_whole_analysis_equals_its_queries(spark, data_dir, scratch, monkeypatch):
    out = str(scratch / "analysis")
    with pytest.raises(LookupError):
        analysis.analysis_table(spark, data_dir, "plan_stats", out)
    rows = {r.table_name: r.row_count for r in analysis.full_analysis_run(spark, data_dir, out, TINY).collect()}
    table = lambda name: analysis.analysis_table(spark, data_dir, name, out)
    scores = model_jobs.score_churn(spark, data_dir, TINY)
    t = Inputs(spark, data_dir)
    expected = {name: getattr(snapshot, name)(spark, data_dir) for name in ("dataset_profile", "plan_stats", "cohort_matrix", "channel_flags", "segment_distribution", "segment_mrr")}
    expected |= {name: getattr(revenue_jobs, name)(spark, data_dir) for name in ("mrr_trend", "peak_mrr_month", "mrr_composition")}
    expected |= {name: getattr(evaluation, name)(table("test_scores")) for name in ("classification_report", "roc_curve", "score_histogram")}
    assert rows.keys() == expected.keys() | {"top_features", "executive_summary"}
    for name, df in expected.items():
        assert_same_rows(table(name).collect(), df.collect(), df.columns)
        assert rows[name] == table(name).count()
    assert table("test_scores").count() == scores.count()
    auc = evaluation.roc_auc(table("test_scores")).first().auc
    assert table("executive_summary").first().model_auc == auc and rows["top_features"] == 8

    def fail(*_):
        raise RuntimeError("made up for the test")

    before = table("segment_mrr").inputFiles()
    monkeypatch.setattr(analysis.summary, "executive_summary", fail)
    with pytest.raises(RuntimeError):
        analysis.full_analysis_run(spark, data_dir, out, TINY)
    assert table("segment_mrr").inputFiles() == before
    monkeypatch.undo()
    analysis.full_analysis_run(spark, data_dir, out, TINY)
    assert table("segment_mrr").inputFiles() != before


def test_analysis_looks_for_copies_of_ledger_rows_once(spark):
    rows = [("a", "2024-01", "Growth", 100, "2024-01-31"), ("b", "2024-01", "Growth", 40, "2024-01-31"), ("b", "2024-02", "Growth", 90, "2024-03-01")]
    events = ledger(spark, rows + rows[:1])
    events = events.union(events.withColumn("event_type", F.lit("churned"))).union(events.withColumn("event_type", F.lit(None)))
    totals = revenue.movement_totals(events)
    assert totals.count() == 6
    for metric in (revenue.mrr_trend, revenue.peak_mrr_month, revenue.mrr_composition):
        assert metric(totals).collect() == metric(events).collect()
    assert [r.mrr for r in revenue.mrr_trend(totals).collect()] == [140, 90]


def test_restatements_by_hand(spark):
    rows = [("a", "2024-01", "Growth", 100, "2024-01-31"), ("b", "2024-01", "Growth", 40, "2024-03-31"), ("b", "2024-02", "Growth", 10, "2024-04-01"), ("c", "2024-04", "Growth", 10, "2024-04-20")]
    found = [tuple(r) for r in revenue.mrr_restatements(ledger(spark, rows + rows[1:2])).collect()]
    assert found == [
        ("2024-01", "2024-02", 100, None, 100 / 140),
        ("2024-01", "2024-03", 140, 40, 1.0),
        ("2024-01", "2024-04", 140, 0, 1.0),
        ("2024-02", "2024-03", 0, None, 0.0),
        ("2024-02", "2024-04", 10, 10, 1.0),
    ]


def test_spells_against_walking_through_the_months(spark, data_dir):
    events = Inputs(spark, data_dir).mrr_events
    levels = {(r.customer_id, r.month): r.mrr for r in events.distinct().groupBy("customer_id", "month").agg(F.sum("mrr").alias("mrr")).collect()}
    months = [f"{y}-{m:02d}" for y in (2022, 2023, 2024) for m in range(1, 13)]
    expected = []
    for customer in {c for c, _ in levels}:
        runs = []
        for i, month in enumerate(months):
            mrr = levels.get((customer, month), 0)
            if mrr > 0:
                if not runs or runs[-1][1] != i - 1:
                    runs.append([i, i, 0])
                runs[-1][1:] = i, runs[-1][2] + mrr
        for n, (a, b, billed) in enumerate(runs):
            away = runs[n + 1][0] - b - 1 if n + 1 < len(runs) else None
            expected.append((customer, n + 1, months[a], months[b], b - a + 1, billed, away))
    found = spells.subscription_spells(events)
    assert_same_rows(found.collect(), expected, found.columns)
    share = spells.return_share(found).first()
    assert share.return_share == sum(r[-1] is not None for r in expected) / sum(r[3] < "2024-12" for r in expected)
