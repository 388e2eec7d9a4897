"""Snapshot metrics: churn, tenure, MRR and lifetime value per plan and channel.

Snapshot rows that share a ``customer_id`` are copies of one customer, so every
operator first keeps one row per customer (:func:`unique_customers`). That
de-duplication aggregates map-side before its shuffle, so even a customer
copied into a third of all rows costs one row per map task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mrrkit.functions.rounding import ratio, round_ratio
from mrrkit.functions.rules import PLAN_TIERS, tier_rank

SNAPSHOT_DATE = dt.date(2024, 12, 31)
TENURE_PERIOD_DAYS = 30


def unique_customers(c: DataFrame, *columns: str) -> DataFrame:
    """One row per customer, with ``customer_id`` and the given ``columns``
    (all columns when none are given).

    Rows sharing a ``customer_id`` are identical copies, so ``distinct`` over
    the projection keeps exactly one row per customer. Projecting first lets
    the scan read only those columns; the distinct is a hash aggregation whose
    map-side part collapses copies before the shuffle."""
    if columns:
        c = c.select("customer_id", *[x for x in columns if x != "customer_id"])
    return c.distinct()


def active_customers(c: DataFrame) -> DataFrame:
    """Customers who have not churned (``churned = 0``), all columns kept."""
    return unique_customers(c).where(F.col("churned") == 0)


def customer_lifecycle(c: DataFrame, as_of: dt.date = SNAPSHOT_DATE) -> DataFrame:
    """Recompute churn flag and tenure from the dates at snapshot ``as_of``.

    Tenure counts whole 30-day periods from signup to the churn date, or to
    ``as_of`` while active; it is floored, so a signup after ``as_of`` gives a
    negative tenure. Calendar months are deliberately not used.
    """
    end = F.coalesce(F.col("churn_date"), F.lit(as_of))
    days = F.datediff(end, F.col("signup_date"))
    return unique_customers(c, "signup_date", "churn_date").select(
        "customer_id",
        F.col("churn_date").isNotNull().cast("int").alias("churned"),
        F.floor(days / F.lit(TENURE_PERIOD_DAYS)).cast("int").alias("tenure_months"),
    )


def with_plan_price(df: DataFrame, plans: DataFrame, price_col: str = "price") -> DataFrame:
    """Attach the catalogue price of ``df.plan``; fails on a plan not in ``plans``.

    Spark broadcasts the catalogue while it is below its size threshold.
    """
    catalogue = plans.select("plan", F.col("price").alias("_price"))
    joined = df.join(catalogue, on="plan", how="left")
    checked = F.when(
        F.col("_price").isNull(),
        F.raise_error(F.concat(F.lit("plan missing from the plan catalogue: "), F.coalesce(F.col("plan"), F.lit("null")))),
    ).otherwise(F.col("_price"))
    return joined.withColumn(price_col, checked.cast("long")).drop("_price")


def price_subscriptions(c: DataFrame, plans: DataFrame) -> DataFrame:
    """Price each customer from the catalogue: ``price x max(1, seats)``.

    The snapshot's own ``mrr`` is ignored. An unknown plan fails the job.
    """
    priced = with_plan_price(unique_customers(c, "plan", "seats"), plans)
    return priced.select(
        "customer_id",
        "plan",
        "seats",
        "price",
        (F.col("price") * F.greatest(F.lit(1), F.col("seats"))).cast("long").alias("mrr"),
    )


def customer_lifetime_value(c: DataFrame) -> DataFrame:
    """Revenue generated so far per customer: snapshot MRR times tenure."""
    return unique_customers(c, "plan", "channel", "mrr", "tenure_months").select(
        "customer_id",
        "plan",
        "channel",
        "mrr",
        "tenure_months",
        (F.col("mrr") * F.col("tenure_months")).cast("long").alias("ltv"),
    )


def _plan_or_channel_counts(c: DataFrame, key: str) -> DataFrame:
    return unique_customers(c, key, "churned", "mrr", "tenure_months").groupBy(key).agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum("churned").cast("long").alias("_churned"),
        F.sum("mrr").cast("long").alias("_mrr"),
        F.sum("tenure_months").cast("long").alias("_tenure"),
        F.sum(F.col("mrr") * F.col("tenure_months")).cast("long").alias("_revenue"),
    )


def churn_by_plan(c: DataFrame) -> DataFrame:
    """Per plan: customers, churned, churn % (2 places), mean tenure (1 place),
    mean MRR (0 places) and an estimated LTV.

    Churn here is the share of customers who ever churned, not a monthly rate.
    ``estimated_ltv`` is mean MRR divided by that share, i.e. total MRR over
    churned customers, rounded to 0 places and null when nobody churned. All
    rounding is half up on the exact ratio. Ordered by rounded mean MRR.
    """
    g = _plan_or_channel_counts(c, "plan")
    return g.select(
        "plan",
        F.col("_n").alias("total_customers"),
        F.col("_churned").alias("churned_customers"),
        round_ratio(F.col("_churned") * 100, F.col("_n"), 2).alias("churn_rate_pct"),
        round_ratio(F.col("_tenure"), F.col("_n"), 1).alias("avg_tenure_months"),
        round_ratio(F.col("_mrr"), F.col("_n"), 0).alias("avg_mrr"),
        round_ratio(F.col("_mrr"), F.col("_churned"), 0).alias("estimated_ltv"),
    ).orderBy(F.col("avg_mrr").asc_nulls_last(), F.col("plan").asc_nulls_last())


def channel_performance(c: DataFrame) -> DataFrame:
    """Per acquisition channel (null channel is its own group): counts, churn %
    (2 places), mean MRR (0), mean tenure (1) and the revenue generated so far,
    the sum of MRR x tenure. Ordered by revenue, highest first."""
    g = _plan_or_channel_counts(c, "channel")
    return g.select(
        "channel",
        F.col("_n").alias("total_customers"),
        F.col("_churned").alias("churned_customers"),
        round_ratio(F.col("_churned") * 100, F.col("_n"), 2).alias("churn_rate_pct"),
        round_ratio(F.col("_mrr"), F.col("_n"), 0).alias("avg_mrr"),
        round_ratio(F.col("_tenure"), F.col("_n"), 1).alias("avg_tenure_months"),
        F.col("_revenue").alias("total_revenue_generated"),
    ).orderBy(F.col("total_revenue_generated").desc_nulls_last(), F.col("channel").asc_nulls_first())


def order_by_tier(df: DataFrame, column: str = "plan", tiers: tuple[str, ...] = PLAN_TIERS) -> DataFrame:
    """Add ``tier_rank`` (1-based position of ``column`` in ``tiers``, null for
    unlisted values) and sort by it, unlisted values last."""
    return df.withColumn("tier_rank", tier_rank(F.col(column), tiers)).orderBy(
        F.col("tier_rank").asc_nulls_last(), F.col(column)
    )


def plan_stats(c: DataFrame, tiers: tuple[str, ...] = PLAN_TIERS) -> DataFrame:
    """Unrounded per-plan figures in tier order; unlisted plans sort last."""
    g = _plan_or_channel_counts(c, "plan").select(
        "plan",
        F.col("_n").alias("total"),
        F.col("_churned").alias("churned"),
        ratio(F.col("_mrr"), F.col("_n")).alias("avg_mrr"),
        ratio(F.col("_tenure"), F.col("_n")).alias("avg_tenure"),
        ratio(F.col("_churned"), F.col("_n")).alias("churn_rate"),
    )
    return order_by_tier(g, "plan", tiers)


def channel_stats(c: DataFrame) -> DataFrame:
    """Unrounded per-channel figures, longest mean tenure first.

    Customers without a channel are left out."""
    g = _plan_or_channel_counts(c.where(F.col("channel").isNotNull()), "channel")
    return g.select(
        "channel",
        F.col("_n").alias("customers"),
        ratio(F.col("_churned"), F.col("_n")).alias("churn_rate"),
        ratio(F.col("_mrr"), F.col("_n")).alias("avg_mrr"),
        ratio(F.col("_tenure"), F.col("_n")).alias("avg_tenure"),
    ).orderBy(F.col("avg_tenure").desc(), F.col("channel"))


def channel_flags(c: DataFrame) -> DataFrame:
    """:func:`channel_stats` plus two flags: the single channel with the longest
    mean tenure (ties to the first name), and channels whose churn rate is
    strictly above the median channel's (each channel weighted equally).

    The windows run over one row per channel, a handful of rows."""
    stats = channel_stats(c)
    all_channels = Window.partitionBy()
    by_tenure = Window.orderBy(F.col("avg_tenure").desc(), F.col("channel"))
    return stats.select(
        "*",
        (F.row_number().over(by_tenure) == 1).alias("longest_tenure"),
        (F.col("churn_rate") > F.median("churn_rate").over(all_channels)).alias("above_median_churn"),
    ).orderBy(F.col("avg_tenure").desc(), F.col("channel"))


def churn_by_plan_channel(c: DataFrame) -> DataFrame:
    """Churn share and mean tenure for every plan and channel pair that occurs."""
    g = unique_customers(c, "plan", "channel", "churned", "tenure_months").groupBy("plan", "channel").agg(
        F.count(F.lit(1)).alias("total_customers"),
        F.sum("churned").cast("long").alias("churned_customers"),
        F.avg("tenure_months").alias("avg_tenure"),
    )
    return g.select(
        "plan",
        "channel",
        "total_customers",
        "churned_customers",
        ratio(F.col("churned_customers"), F.col("total_customers")).alias("churn_rate"),
        "avg_tenure",
    )
