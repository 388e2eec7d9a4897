"""Ingest jobs: declared-schema reads, de-duplication, clean and quarantine
tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mrrkit.plans.inputs import Inputs
from mrrkit.schemas import CUSTOMERS, MRR_EVENTS
from mrrkit.sources import ingest
from mrrkit.storage import checkpoint_root, source_tag, table_path


def customers_ingest(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write valid customers to ``customers_clean`` and each broken rule to
    ``customers_quarantine``; return the stored clean customers."""
    t = Inputs(spark, data_dir)
    tag = source_tag(data_dir)
    clean_path = table_path(spark, f"customers_clean_{tag}", output_dir)
    quarantine_path = table_path(spark, f"customers_quarantine_{tag}", output_dir)
    checkpoint_root(spark)
    checked = ingest.check_customers(t.customers, t.plans).checkpoint()
    ingest.customer_violations(checked).write.mode("overwrite").parquet(quarantine_path)
    ingest.clean_customers(checked).write.mode("overwrite").parquet(clean_path)
    return spark.read.schema(CUSTOMERS).parquet(clean_path)


def ledger_ingest(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the distinct ledger rows to ``mrr_events_clean`` and every
    violation to ``mrr_events_quarantine``; return the stored violations."""
    t = Inputs(spark, data_dir)
    tag = source_tag(data_dir)
    clean_path = table_path(spark, f"mrr_events_clean_{tag}", output_dir)
    quarantine_path = table_path(spark, f"mrr_events_quarantine_{tag}", output_dir)
    # One de-duplication of the raw ledger feeds both outputs: the distinct
    # rows with their copy counts are checkpointed, then written twice over.
    checkpoint_root(spark)
    counted = ingest.counted_rows(t.mrr_events).checkpoint()
    counted.drop("_copies").hint("rebalance", "month").write.mode("overwrite").partitionBy("month").parquet(clean_path)
    ingest.violations_of_counted(counted).write.mode("overwrite").parquet(quarantine_path)
    return spark.read.schema("customer_id string, month string, rule string").parquet(quarantine_path)


def read_clean_ledger(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(MRR_EVENTS).parquet(path).select(*MRR_EVENTS.fieldNames())
