"""SQL views of the main metrics over the snapshot and the ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mrrkit.operators import cohorts, customers, revenue, segments
from mrrkit.plans.inputs import Inputs

METRIC_VIEWS = (
    "mrr_summary",
    "churn_by_plan",
    "channel_performance",
    "cohort_base",
    "cohort_retention",
    "customer_segments",
    "net_revenue_retention",
)


def register_views(c: DataFrame, e: DataFrame) -> list[str]:
    """Register the base tables (``customers``, ``mrr_events``) and the seven
    metric views as temporary views; a later call replaces them."""
    c.createOrReplaceTempView("customers")
    e.createOrReplaceTempView("mrr_events")
    builders = {
        "mrr_summary": lambda: revenue.mrr_summary(e),
        "churn_by_plan": lambda: customers.churn_by_plan(c),
        "channel_performance": lambda: customers.channel_performance(c),
        "cohort_base": lambda: cohorts.cohort_base(c),
        "cohort_retention": lambda: cohorts.cohort_retention(c),
        "customer_segments": lambda: segments.customer_segments(c),
        "net_revenue_retention": lambda: revenue.net_revenue_retention(e),
    }
    for name in METRIC_VIEWS:
        builders[name]().createOrReplaceTempView(name)
    return list(METRIC_VIEWS)


def metric_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the views and return each view's name and row count, counted by
    querying the view through SQL."""
    t = Inputs(spark, data_dir)
    names = register_views(t.customers, t.mrr_events)
    counts = [
        spark.sql(f"SELECT '{name}' AS view_name, COUNT(*) AS row_count FROM {name}") for name in names
    ]
    result = counts[0]
    for df in counts[1:]:
        result = result.unionByName(df)
    return result.select("view_name", F.col("row_count").cast("long"))
