"""All monthly figures of the ledger in one long table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mrrkit.operators import revenue

# Metric in :mod:`mrrkit.operators.revenue`, and the figures taken from it.
FIGURES = {
    "monthly_kpis": ("total_mrr", "active_customers", "billable_mrr", "nrr_pct"),
    "mrr_bridge": ("opening_mrr", "new_mrr", "expansion_mrr", "contraction_mrr", "churned_mrr", "closing_mrr"),
    "gross_revenue_retention": ("grr_pct",),
    "quick_ratio": ("quick_ratio",),
    "monthly_churn_rate": ("churn_rate",),
    "arpa_trend": ("paying_customers", "arpa"),
}


def monthly_scorecard(e: DataFrame) -> DataFrame:
    """One row per month and figure that has a value in it."""

    def long(metric: str, figures: tuple[str, ...]) -> DataFrame:
        values = F.array(*[F.struct(F.lit(f).alias("figure"), F.col(f).cast("double").alias("value")) for f in figures])
        return getattr(revenue, metric)(e).select("month", F.inline(values)).where("value is not null")

    return reduce(DataFrame.unionByName, [long(*item) for item in FIGURES.items()])
