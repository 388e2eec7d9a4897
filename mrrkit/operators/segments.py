"""Rule-based customer segments and their size and revenue."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mrrkit.functions.months import month_start, month_text
from mrrkit.functions.rounding import round_ratio
from mrrkit.functions.rules import SegmentThresholds, segment
from mrrkit.operators.customers import TENURE_PERIOD_DAYS, unique_customers
from mrrkit.operators.revenue import FIRST_MONTH, LAST_MONTH


def customer_segments(c: DataFrame, thresholds: SegmentThresholds = SegmentThresholds()) -> DataFrame:
    """Each customer with the first segment rule that holds (see
    :func:`mrrkit.functions.rules.segment`)."""
    return unique_customers(c, "plan", "mrr", "tenure_months", "churned", "nps_score").select(
        "customer_id",
        "plan",
        "mrr",
        "tenure_months",
        "churned",
        "nps_score",
        segment(t=thresholds).alias("segment"),
    )


def segment_distribution(c: DataFrame, thresholds: SegmentThresholds = SegmentThresholds()) -> DataFrame:
    """Customers per segment and their share of all customers, half up to 1
    place. The share's window runs over at most seven segment rows."""
    counts = customer_segments(c, thresholds).groupBy("segment").agg(F.count(F.lit(1)).alias("customers"))
    total = F.sum("customers").over(Window.partitionBy())
    return counts.select(
        "segment", "customers", round_ratio(F.col("customers") * 100, total, 1).alias("share_pct")
    ).orderBy(F.col("customers").desc(), F.col("segment"))


def segment_mrr(c: DataFrame, thresholds: SegmentThresholds = SegmentThresholds()) -> DataFrame:
    """Snapshot MRR of active customers per segment, also in thousands."""
    active = customer_segments(c, thresholds).where(F.col("churned") == 0)
    sums = active.groupBy("segment").agg(F.sum("mrr").cast("long").alias("mrr"))
    return sums.select("segment", "mrr", (F.col("mrr") / F.lit(1000.0)).alias("mrr_k")).orderBy(
        F.col("mrr").desc(), F.col("segment")
    )


def segment_by_plan(c: DataFrame, thresholds: SegmentThresholds = SegmentThresholds()) -> DataFrame:
    """Customers, snapshot MRR and active customers' MRR per segment and plan."""
    return customer_segments(c, thresholds).groupBy("segment", "plan").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("mrr").cast("long").alias("mrr"),
        F.sum(F.when(F.col("churned") == 0, F.col("mrr")).otherwise(F.lit(0))).cast("long").alias("active_mrr"),
    )


def monthly_segments(
    c: DataFrame, first_month: str = FIRST_MONTH, last_month: str = LAST_MONTH, thresholds: SegmentThresholds = SegmentThresholds()
) -> DataFrame:
    """The snapshot as of every month's end: one row per customer and ``month`` from
    signup on, with ``churned``, ``tenure_months`` and ``segment`` as they were then, and
    ``from_segment``, that of the month before (null if there was none).

    Plan, MRR and NPS have no history and are those of ``c``. A customer's months are
    generated and judged where the customer is read, so nothing is shuffled for them.
    """
    people = unique_customers(c, "signup_date", "churn_date", "mrr", "nps_score")
    first = F.greatest(F.trunc("signup_date", "MM"), month_start(F.lit(first_month)))
    last = month_start(F.lit(last_month))
    months = people.where(first <= last).select("*", F.explode(F.sequence(first, last, F.expr("interval 1 month"))).alias("start"))

    def at(day: Column) -> tuple[Column, Column, Column]:
        churned = F.coalesce((F.col("churn_date") <= day).cast("int"), F.lit(0))
        days = F.datediff(F.when(churned == 1, F.col("churn_date")).otherwise(day), F.col("signup_date"))
        tenure = F.floor(days / F.lit(TENURE_PERIOD_DAYS)).cast("int")
        return churned, tenure, segment(churned, tenure, t=thresholds)

    churned, tenure, now = at(F.last_day("start"))
    day_before = F.date_add("start", -1)
    known = (F.col("signup_date") <= day_before) & (F.col("start") > month_start(F.lit(first_month)))
    return months.select(
        "customer_id",
        month_text("start").alias("month"),
        churned.alias("churned"),
        tenure.alias("tenure_months"),
        now.alias("segment"),
        F.when(known, at(day_before)[2]).alias("from_segment"),
    )


def segment_migration(monthly: DataFrame) -> DataFrame:
    """Customers per month, segment of the month before and segment, given
    :func:`monthly_segments`. Those who stay and those who are new count too."""
    return monthly.groupBy("month", "from_segment", F.col("segment").alias("to_segment")).agg(F.count(F.lit(1)).alias("customers"))
