"""Building the monthly MRR ledger from the customer snapshot.

For each customer the ledger has one row per calendar month from the signup
month to the churn month (or the snapshot month while active). A month's MRR is
the plan price times that month's seats: the customer's base seats plus that
month's seat offset, at least one. The first row is ``new``; later rows compare
with the previous month (higher ``expansion``, lower ``contraction``, equal
``recurring``); a churned customer's last row is ``churned`` with MRR 0.

How it runs: seat offsets are gathered into one small map per customer (at most
one entry per month), joined to the snapshot on ``customer_id`` and the months
are generated inside that row's task. The previous month's MRR is computed from
the same map, so the exploded ledger rows are never shuffled: the only shuffles
are of the snapshot and of the offsets, both keyed by customer.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mrrkit.functions.months import month_text, shift_month
from mrrkit.operators.customers import SNAPSHOT_DATE, unique_customers, with_plan_price


def run_bounds(as_of: dt.date) -> tuple[Column, Column]:
    """First and last month (as first-of-month dates) of each customer's run."""
    start = F.trunc(F.col("signup_date"), "MM")
    end = F.trunc(F.coalesce(F.col("churn_date"), F.lit(as_of)), "MM")
    return start, end


def month_spine(c: DataFrame, as_of: dt.date = SNAPSHOT_DATE) -> DataFrame:
    """One row per customer and calendar month subscribed, signup month to churn
    month (or the ``as_of`` month), both inclusive. A start after the end gives
    no rows."""
    start, end = run_bounds(as_of)
    runs = unique_customers(c, "signup_date", "churn_date").select("customer_id", start.alias("_start"), end.alias("_end"))
    months = runs.where(F.col("_start") <= F.col("_end")).select(
        "customer_id", F.explode(F.sequence("_start", "_end", F.expr("interval 1 month"))).alias("_month_dt")
    )
    return months.select("customer_id", month_text("_month_dt").alias("month"))


def seat_offsets_by_customer(seat_changes: DataFrame) -> DataFrame:
    """One row per customer: a map from ``yyyy-MM`` month to its seat offset.

    ``(customer_id, month)`` is unique in the offsets table, so each map holds at
    most one entry per month; exact copies collapse in the set.
    """
    return seat_changes.groupBy("customer_id").agg(
        F.map_from_entries(F.collect_set(F.struct("month", "seat_delta"))).alias("_offsets")
    )


def month_mrr(month: Column, price: str = "price") -> Column:
    offset = F.coalesce(F.try_element_at(F.col("_offsets"), month), F.lit(0))
    seats = F.greatest(F.lit(1), F.col("seats") + offset)
    return (F.col(price) * seats).cast("long")


def movement_type(mrr: Column, previous_mrr: Column, is_first: Column, is_churn_month: Column) -> Column:
    return (
        F.when(is_churn_month, "churned")
        .when(is_first, "new")
        .when(mrr > previous_mrr, "expansion")
        .when(mrr < previous_mrr, "contraction")
        .otherwise("recurring")
    )


def _ledger_rows(
    c: DataFrame,
    plans: DataFrame,
    seat_changes: DataFrame | None,
    as_of: dt.date,
    only_month: str | None = None,
) -> DataFrame:
    start, end = run_bounds(as_of)
    customers = with_plan_price(
        unique_customers(c, "signup_date", "churn_date", "plan", "channel", "seats"),
        plans,
    ).select("*", start.alias("_start"), end.alias("_end"))

    if only_month is not None:
        # Only two months of offsets matter: the month itself and the one before.
        wanted = [only_month, shift_month(F.lit(only_month), -1)]
        if seat_changes is not None:
            seat_changes = seat_changes.where((F.col("month") == wanted[0]) | (F.col("month") == wanted[1]))
        first = F.greatest(F.col("_start"), F.to_date(F.lit(only_month), "yyyy-MM"))
        last = F.least(F.col("_end"), F.to_date(F.lit(only_month), "yyyy-MM"))
    else:
        first, last = F.col("_start"), F.col("_end")

    if seat_changes is not None:
        customers = customers.join(seat_offsets_by_customer(seat_changes), on="customer_id", how="left")
    else:
        customers = customers.withColumn("_offsets", F.lit(None).cast("map<string,int>"))

    months = customers.where(first <= last).select(
        "*", F.explode(F.sequence(first, last, F.expr("interval 1 month"))).alias("_month_dt")
    )
    month = month_text(F.col("_month_dt"))
    mrr = month_mrr(month)
    previous_mrr = month_mrr(shift_month(month, -1))
    is_first = F.col("_month_dt") == F.col("_start")
    is_churn_month = F.col("churn_date").isNotNull() & (F.col("_month_dt") == F.col("_end"))
    return months.select(
        "customer_id",
        month.alias("month"),
        "plan",
        "channel",
        F.when(is_churn_month, F.lit(0).cast("long")).otherwise(mrr).alias("mrr"),
        movement_type(mrr, previous_mrr, is_first, is_churn_month).alias("event_type"),
    )


def build_mrr_events(
    c: DataFrame,
    plans: DataFrame,
    as_of: dt.date = SNAPSHOT_DATE,
    seat_changes: DataFrame | None = None,
) -> DataFrame:
    """The whole ledger: ``customer_id, month, plan, channel, mrr, event_type``.

    ``seat_changes`` holds ``(customer_id, month, seat_delta)``: seats above or
    below the base for that one month (a missing or null offset is 0; offsets
    outside a customer's months are ignored). A plan missing from ``plans``
    fails the job.
    """
    return _ledger_rows(c, plans, seat_changes, as_of)


def build_ledger_month(
    c: DataFrame,
    plans: DataFrame,
    month: str,
    as_of: dt.date = SNAPSHOT_DATE,
    seat_changes: DataFrame | None = None,
) -> DataFrame:
    """The rows :func:`build_mrr_events` gives for one ``yyyy-MM`` month,
    computed without generating the other months."""
    return _ledger_rows(c, plans, seat_changes, as_of, only_month=month)


def customer_month_totals(e: DataFrame) -> DataFrame:
    """Distinct ledger rows summed per ``(customer_id, month)``: ``rows``, ``mrr``."""
    return e.distinct().groupBy("customer_id", "month").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("mrr").cast("long").alias("mrr")
    )


def ledger_reconciliation(
    e: DataFrame,
    c: DataFrame,
    plans: DataFrame,
    seat_changes: DataFrame | None = None,
    as_of: dt.date = SNAPSHOT_DATE,
) -> DataFrame:
    """Every customer-month where the loaded ledger differs from the rebuilt one.

    Status is the first that holds: ``missing_given`` (no loaded row),
    ``missing_built`` (not in the rebuilt ledger), ``repeated`` (several
    distinct loaded rows), ``mrr_differs`` or ``event_differs`` (event types
    compared null-safely). Matching customer-months are left out.

    Both sides are reduced to one row per customer-month before the outer
    join, so a customer with many rows per month cannot skew it.
    """
    given = e.distinct().groupBy("customer_id", "month").agg(
        F.count(F.lit(1)).alias("given_rows"),
        F.sum("mrr").cast("long").alias("given_mrr"),
        F.first("event_type", ignorenulls=False).alias("_given_event"),
    )
    built = build_mrr_events(c, plans, as_of, seat_changes).select(
        "customer_id",
        "month",
        F.col("mrr").alias("built_mrr"),
        F.col("event_type").alias("_built_event"),
        F.lit(True).alias("_in_built"),
    )
    both = given.join(built, on=["customer_id", "month"], how="full_outer")
    status = (
        F.when(F.col("given_rows").isNull(), "missing_given")
        .when(F.col("_in_built").isNull(), "missing_built")
        .when(F.col("given_rows") > 1, "repeated")
        .when(F.col("given_mrr") != F.col("built_mrr"), "mrr_differs")
        .when(~F.col("_given_event").eqNullSafe(F.col("_built_event")), "event_differs")
        .otherwise("ok")
    )
    return both.select(
        "customer_id",
        "month",
        F.coalesce(F.col("given_rows"), F.lit(0)).cast("long").alias("given_rows"),
        "given_mrr",
        "built_mrr",
        status.alias("status"),
    ).where(F.col("status") != "ok")


def snapshot_ledger_check(c: DataFrame, e: DataFrame, month: str = "2024-12") -> DataFrame:
    """Each active customer's snapshot MRR beside their ledger MRR of ``month``
    (distinct rows summed; null when the ledger has none) and the difference."""
    ledger = (
        e.where(F.col("month") == month)
        .distinct()
        .groupBy("customer_id")
        .agg(F.sum("mrr").cast("long").alias("ledger_mrr"))
    )
    active = unique_customers(c, "churned", "mrr").where(F.col("churned") == 0).select(
        "customer_id", F.col("mrr").alias("snapshot_mrr")
    )
    joined = active.join(ledger, on="customer_id", how="left")
    return joined.select(
        "customer_id",
        "snapshot_mrr",
        "ledger_mrr",
        (F.col("ledger_mrr") - F.col("snapshot_mrr")).alias("difference"),
    )


def ledger_lifetime_revenue(e: DataFrame, c: DataFrame) -> DataFrame:
    """Per ledger customer: first and last month, months billed, the MRR billed
    over all distinct rows, and the snapshot's MRR x tenure beside it (null when
    the customer is missing from the snapshot)."""
    per_customer = (
        customer_month_totals(e)
        .groupBy("customer_id")
        .agg(
            F.min("month").alias("first_month"),
            F.max("month").alias("last_month"),
            F.count(F.lit(1)).alias("months"),
            F.sum("mrr").cast("long").alias("billed_mrr"),
        )
    )
    snapshot = unique_customers(c, "mrr", "tenure_months").select(
        "customer_id", (F.col("mrr") * F.col("tenure_months")).cast("long").alias("snapshot_ltv")
    )
    return per_customer.join(snapshot, on="customer_id", how="left")
