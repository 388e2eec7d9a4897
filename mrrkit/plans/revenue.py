"""Jobs over the MRR ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mrrkit.operators import level_shifts, revenue, spells
from mrrkit.plans.inputs import Inputs
from mrrkit.storage import new_version, source_tag, table_path


def _ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inputs(spark, data_dir).mrr_events


def billable_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.billable_events(_ledger(spark, data_dir))


def mrr_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.mrr_summary(_ledger(spark, data_dir))


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.approx_active_customers(_ledger(spark, data_dir))


def mrr_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.mrr_trend(_ledger(spark, data_dir))


def mrr_trend_by_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.mrr_trend_by_plan(_ledger(spark, data_dir))


def peak_mrr_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.peak_mrr_month(_ledger(spark, data_dir))


def mrr_by_event_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.mrr_by_event_type(_ledger(spark, data_dir))


def mrr_composition(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.mrr_composition(_ledger(spark, data_dir))


def ledger_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.ledger_profile(_ledger(spark, data_dir))


def late_rows_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.late_rows_by_month(_ledger(spark, data_dir))


def classify_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.classify_movements(_ledger(spark, data_dir))


def net_revenue_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.net_revenue_retention(_ledger(spark, data_dir))


def net_revenue_retention_by_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.net_revenue_retention_by_plan(_ledger(spark, data_dir))


def customer_level_nrr(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.customer_level_nrr(_ledger(spark, data_dir))


def mrr_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.mrr_bridge(_ledger(spark, data_dir))


def monthly_churn_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.monthly_churn_rate(_ledger(spark, data_dir))


def monthly_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.monthly_kpis(_ledger(spark, data_dir))


def gross_revenue_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.gross_revenue_retention(_ledger(spark, data_dir))


def quick_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.quick_ratio(_ledger(spark, data_dir))


def next_month_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.next_month_pairs(_ledger(spark, data_dir))


def arpa_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.arpa_trend(_ledger(spark, data_dir))


def mrr_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.mrr_restatements(_ledger(spark, data_dir))


def mrr_level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    return level_shifts.mrr_level_shifts(_ledger(spark, data_dir))


def subscription_spells(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Store every customer's runs of paid months, and beside them the share of ended
    runs that were followed by another; return the runs."""
    path = new_version(table_path(spark, f"subscription_spells_{source_tag(data_dir)}", output_dir))
    spells.subscription_spells(_ledger(spark, data_dir)).write.parquet(f"{path}/spells")
    found = spark.read.parquet(f"{path}/spells")
    spells.return_share(found).write.parquet(f"{path}/return_share")
    return found
