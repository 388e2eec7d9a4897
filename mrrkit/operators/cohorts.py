"""Signup cohorts: retention histograms, survival curves and cohort revenue.

Two retention definitions coexist on purpose:

* :func:`cohort_retention` counts customers per exact tenure inside a cohort,
  relative to the count at the cohort's shortest tenure. It is a histogram, so
  it is sparse and can exceed 100%.
* :func:`cohort_survival` is the share of a cohort whose tenure exceeds each
  age. Active customers who have not reached an age count as lost (no
  censoring), so recent cohorts fall to 0 at ages they cannot have reached.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mrrkit.functions.months import month_start, month_text
from mrrkit.functions.rounding import ratio, round_ratio
from mrrkit.operators.customers import unique_customers
from mrrkit.operators.revenue import billable_events

HORIZON_MONTHS = 12
LATEST_COHORTS = 18


def cohort_base(c: DataFrame) -> DataFrame:
    """Each customer labelled with their signup month as ``cohort_month``."""
    return unique_customers(c, "signup_date", "tenure_months", "churned", "plan", "mrr").select(
        "customer_id",
        month_text("signup_date").alias("cohort_month"),
        "tenure_months",
        "churned",
        "plan",
        "mrr",
    )


def cohort_retention(c: DataFrame) -> DataFrame:
    """Customers per (cohort, exact tenure >= 0) and their % of the count at
    the cohort's smallest tenure, half up to 1 place.

    Aggregates first; the window then sees one row per cohort and tenure."""
    counts = (
        cohort_base(c)
        .where(F.col("tenure_months") >= 0)
        .groupBy("cohort_month", "tenure_months")
        .agg(F.count(F.lit(1)).alias("customers_remaining"))
    )
    first = F.first("customers_remaining").over(
        Window.partitionBy("cohort_month").orderBy("tenure_months")
    )
    return counts.select(
        "cohort_month",
        F.col("tenure_months").cast("int").alias("months_since_signup"),
        "customers_remaining",
        round_ratio(F.col("customers_remaining") * 100, first, 1).alias("retention_rate_pct"),
    ).orderBy("cohort_month", "months_since_signup")


def _survival_counts(c: DataFrame, keys: list[str], horizon: int) -> DataFrame:
    """One pass: per group, its size and how many have tenure above each age."""
    extra = [k for k in keys if k != "cohort"]
    cohorts = unique_customers(c, *extra, "signup_date", "tenure_months").select(
        *extra, month_text("signup_date").alias("cohort"), "tenure_months"
    )
    return cohorts.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n"),
        *[F.count_if(F.col("tenure_months") > age).alias(f"_s{age}") for age in range(horizon + 1)],
    )


def _long_survival(wide: DataFrame, keys: list[str], horizon: int) -> DataFrame:
    ages = F.array(
        *[F.struct(F.lit(age).alias("month"), (F.col(f"_s{age}") / F.col("_n")).alias("retention")) for age in range(horizon + 1)]
    )
    return wide.select(*keys, F.inline(ages))


def cohort_survival(c: DataFrame, horizon: int = HORIZON_MONTHS) -> DataFrame:
    """Per signup cohort and age 0..``horizon``: the share with tenure above the age.

    Dense (every age for every cohort), unrounded, never rising with age."""
    return _long_survival(_survival_counts(c, ["cohort"], horizon), ["cohort"], horizon)


def cohort_survival_by_plan(c: DataFrame, horizon: int = HORIZON_MONTHS) -> DataFrame:
    """:func:`cohort_survival` for every (plan, cohort) pair."""
    keys = ["plan", "cohort"]
    return _long_survival(_survival_counts(c, keys, horizon), keys, horizon)


def latest_cohorts(df: DataFrame, n: int = LATEST_COHORTS, cohort: str = "cohort") -> DataFrame:
    """The ``n`` latest cohorts of a table with one row per cohort, ascending.
    A distributed top-n, so only ``n`` rows ever meet in one task."""
    return df.orderBy(F.col(cohort).desc()).limit(n).orderBy(cohort)


def cohort_matrix(c: DataFrame, horizon: int = HORIZON_MONTHS, latest: int = LATEST_COHORTS) -> DataFrame:
    """Survival as a heatmap: the ``latest`` cohorts, one column ``M<age>`` per age."""
    wide = _survival_counts(c, ["cohort"], horizon)
    matrix = wide.select(
        "cohort", *[(F.col(f"_s{age}") / F.col("_n")).alias(f"M{age}") for age in range(horizon + 1)]
    )
    return latest_cohorts(matrix, latest)


def cohort_mrr(c: DataFrame, e: DataFrame) -> DataFrame:
    """Billable MRR and paying customers per signup cohort and ledger month.

    Ledger rows are reduced to one per customer-month before the join with the
    snapshot, so the join is one-to-one per month and free of hot keys; ledger
    customers missing from the snapshot drop out.
    """
    levels = billable_events(e).groupBy("customer_id", "month").agg(F.sum("mrr").cast("long").alias("_mrr"))
    cohorts = unique_customers(c, "signup_date").select("customer_id", month_text("signup_date").alias("cohort_month"))
    joined = levels.join(cohorts, on="customer_id", how="inner")
    return joined.groupBy("cohort_month", "month").agg(
        F.sum("_mrr").cast("long").alias("mrr"), F.count(F.lit(1)).alias("customers")
    )


def cohort_revenue_retention(c: DataFrame, e: DataFrame, horizon: int = HORIZON_MONTHS) -> DataFrame:
    """Billable ledger MRR of each signup cohort at ages 0..``horizon`` months
    after its signup month, and that MRR as a % of the cohort's month-0 MRR
    (half up to 1 place; null when the cohort billed nothing in month 0).

    The revenue counterpart of :func:`cohort_survival`: expansion can lift it
    above 100. Ages come from the sums of :func:`cohort_mrr`, one row per cohort and
    ledger month. They are filtered after the window, as Spark would otherwise work
    them out for every customer and month, below the join.
    """
    age = F.months_between(month_start("month"), month_start("cohort_month")).cast("int").alias("age")
    per_age = cohort_mrr(c, e).select("cohort_month", age, "mrr", "customers")
    month0 = F.sum(F.when(F.col("age") == 0, F.col("mrr"))).over(Window.partitionBy("cohort_month"))
    return per_age.select(
        "cohort_month",
        "age",
        "mrr",
        "customers",
        round_ratio(F.col("mrr") * 100, month0, 1).alias("retention_pct"),
    ).where((F.col("age") >= 0) & (F.col("age") <= horizon)).orderBy("cohort_month", "age")


def churn_hazard_by_tenure(c: DataFrame) -> DataFrame:
    """Per plan and tenure: customers who reached it, those who left at it, their
    share (``hazard``) and the Kaplan-Meier share of customers who outlast it.

    An active customer counts up to their own tenure and is then no longer at
    risk, so recent signups do not pass for losses as in :func:`cohort_survival`.
    Negative tenures are left out. The windows see one row per plan and tenure."""
    counts = (
        unique_customers(c, "plan", "tenure_months", "churned")
        .where(F.col("tenure_months") >= 0)
        .groupBy("plan", "tenure_months")
        .agg(F.count(F.lit(1)).alias("customers"), F.count_if(F.col("churned") == 1).alias("churned_customers"))
    )
    by_tenure = Window.partitionBy("plan").orderBy("tenure_months")
    at_risk = F.sum("customers").over(by_tenure.rowsBetween(0, Window.unboundedFollowing))
    hazard = counts.withColumn("at_risk", at_risk).withColumn("hazard", F.col("churned_customers") / F.col("at_risk"))
    survival = F.product(1 - F.col("hazard")).over(by_tenure.rowsBetween(Window.unboundedPreceding, 0))
    return hazard.select("plan", "tenure_months", "at_risk", "churned_customers", "hazard", survival.alias("survival"))


def cohort_churn_vs_expected(c: DataFrame) -> DataFrame:
    """Customers lost by each signup cohort against those that its plans and time under
    observation let expect. A ratio below 1 means that it lost fewer.

    Each customer adds the hazards of their plan up to their own tenure (see
    :func:`churn_hazard_by_tenure`); over all cohorts these add up to those who left."""
    so_far = Window.partitionBy("plan").orderBy("tenure_months").rowsBetween(Window.unboundedPreceding, 0)
    expected = churn_hazard_by_tenure(c).select("plan", "tenure_months", F.sum("hazard").over(so_far).alias("expected"))
    people = unique_customers(c, "signup_date", "plan", "tenure_months", "churned").where("tenure_months >= 0")
    # Added up by plan and tenure first: the join sees one row for each and cohort.
    groups = people.groupBy(month_text("signup_date").alias("cohort"), "plan", "tenure_months").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("churned") == 1).alias("churned")
    )
    sums = groups.join(expected, on=["plan", "tenure_months"]).groupBy("cohort").agg(
        F.sum("n").alias("customers"), F.sum("churned").alias("churned_customers"), F.sum(F.col("n") * F.col("expected")).alias("expected_churned")
    )
    return sums.select("*", ratio(F.col("churned_customers"), F.col("expected_churned")).alias("churn_ratio"))
