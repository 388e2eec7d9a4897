"""Jobs over the customer snapshot."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from mrrkit.operators import cohorts, customers, plan_moves, segments, summary, tenure
from mrrkit.plans.inputs import Inputs
from mrrkit.storage import new_version, source_tag, table_path


def active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.active_customers(Inputs(spark, data_dir).customers)


def customer_lifecycle(spark: SparkSession, data_dir: str, as_of: dt.date = customers.SNAPSHOT_DATE) -> DataFrame:
    return customers.customer_lifecycle(Inputs(spark, data_dir).customers, as_of)


def price_subscriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Inputs(spark, data_dir)
    return customers.price_subscriptions(t.customers, t.plans)


def customer_lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.customer_lifetime_value(Inputs(spark, data_dir).customers)


def churn_by_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.churn_by_plan(Inputs(spark, data_dir).customers)


def channel_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.channel_performance(Inputs(spark, data_dir).customers)


def plan_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.plan_stats(Inputs(spark, data_dir).customers)


def channel_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.channel_stats(Inputs(spark, data_dir).customers)


def channel_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.channel_flags(Inputs(spark, data_dir).customers)


def churn_by_plan_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.churn_by_plan_channel(Inputs(spark, data_dir).customers)


def cohort_base(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.cohort_base(Inputs(spark, data_dir).customers)


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.cohort_retention(Inputs(spark, data_dir).customers)


def cohort_survival(spark: SparkSession, data_dir: str, horizon: int = cohorts.HORIZON_MONTHS) -> DataFrame:
    return cohorts.cohort_survival(Inputs(spark, data_dir).customers, horizon)


def cohort_survival_by_plan(spark: SparkSession, data_dir: str, horizon: int = cohorts.HORIZON_MONTHS) -> DataFrame:
    return cohorts.cohort_survival_by_plan(Inputs(spark, data_dir).customers, horizon)


def churn_hazard_by_tenure(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.churn_hazard_by_tenure(Inputs(spark, data_dir).customers)


def plan_migration_matrix(spark: SparkSession, data_dir: str, as_of: dt.date = customers.SNAPSHOT_DATE) -> DataFrame:
    t = Inputs(spark, data_dir)
    return plan_moves.plan_migration_matrix(t.customers, t.plan_changes, as_of)


def mrr_state_forecast(spark: SparkSession, data_dir: str, as_of: dt.date = customers.SNAPSHOT_DATE) -> DataFrame:
    t = Inputs(spark, data_dir)
    return plan_moves.mrr_state_forecast(t.customers, t.plans, t.plan_changes, as_of)


def upgrade_retention(spark: SparkSession, data_dir: str, as_of: dt.date = customers.SNAPSHOT_DATE) -> DataFrame:
    t = Inputs(spark, data_dir)
    return plan_moves.upgrade_retention(t.customers, t.plans, t.plan_changes, as_of)


def cohort_churn_vs_expected(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.cohort_churn_vs_expected(Inputs(spark, data_dir).customers)


def segment_migration(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Store the snapshots of all months, then count the moves between segments."""
    path = new_version(table_path(spark, f"monthly_segments_{source_tag(data_dir)}", output_dir))
    segments.monthly_segments(Inputs(spark, data_dir).customers).write.parquet(path)
    return segments.segment_migration(spark.read.parquet(path))


def tenure_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    return tenure.tenure_regression(Inputs(spark, data_dir).customers)


def plan_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    return plan_moves.plan_paths(Inputs(spark, data_dir).plan_changes)


def cohort_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.cohort_matrix(Inputs(spark, data_dir).customers)


def cohort_mrr(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Inputs(spark, data_dir)
    return cohorts.cohort_mrr(t.customers, t.mrr_events)


def cohort_revenue_retention(spark: SparkSession, data_dir: str, horizon: int = cohorts.HORIZON_MONTHS) -> DataFrame:
    t = Inputs(spark, data_dir)
    return cohorts.cohort_revenue_retention(t.customers, t.mrr_events, horizon)


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return segments.customer_segments(Inputs(spark, data_dir).customers)


def segment_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return segments.segment_distribution(Inputs(spark, data_dir).customers)


def segment_mrr(spark: SparkSession, data_dir: str) -> DataFrame:
    return segments.segment_mrr(Inputs(spark, data_dir).customers)


def segment_by_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    return segments.segment_by_plan(Inputs(spark, data_dir).customers)


def dataset_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Inputs(spark, data_dir)
    return summary.dataset_profile(t.customers, t.mrr_events)


def executive_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Inputs(spark, data_dir)
    return summary.executive_summary(t.customers, t.churn_scores)
