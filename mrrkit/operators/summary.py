"""One-row profiles and headline figures."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mrrkit.operators.customers import unique_customers
from mrrkit.operators.evaluation import roc_auc


def dataset_profile(c: DataFrame, e: DataFrame) -> DataFrame:
    """Customers, ledger rows as loaded, first signup, churn share, mean MRR
    and active MRR. The ledger count is a scalar subquery, not a join."""
    ledger_rows = e.agg(F.count(F.lit(1)).alias("n")).scalar()
    snapshot = unique_customers(c, "signup_date", "churned", "mrr").agg(
        F.count(F.lit(1)).alias("customers"),
        F.min("signup_date").alias("first_signup"),
        F.avg("churned").alias("churn_rate"),
        F.avg("mrr").alias("avg_mrr"),
        F.sum(F.when(F.col("churned") == 0, F.col("mrr")).otherwise(F.lit(0))).cast("long").alias("active_mrr"),
    )
    return snapshot.select(
        "customers",
        ledger_rows.alias("mrr_events"),
        "first_signup",
        "churn_rate",
        "avg_mrr",
        "active_mrr",
    )


def executive_summary(c: DataFrame, scored: DataFrame | None = None) -> DataFrame:
    """Customers, active customers, active MRR, churn share, mean lifetime value
    (MRR x tenure over everyone) and, given scores, their ROC AUC."""
    auc = roc_auc(scored).scalar() if scored is not None else F.lit(None).cast("double")
    headline = unique_customers(c, "churned", "mrr", "tenure_months").agg(
        F.count(F.lit(1)).alias("total_customers"),
        F.count_if(F.col("churned") == 0).alias("active_customers"),
        F.sum(F.when(F.col("churned") == 0, F.col("mrr")).otherwise(F.lit(0))).cast("long").alias("total_mrr"),
        F.avg("churned").alias("churn_rate"),
        F.avg(F.col("mrr") * F.col("tenure_months")).alias("avg_ltv"),
    )
    return headline.select("*", auc.alias("model_auc"))
