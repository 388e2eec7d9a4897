"""Unbroken runs of paid months, who comes back after a break, and whose billing
fails to arrive."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mrrkit.functions.months import month_end_epoch_seconds, shift_month
from mrrkit.functions.rounding import ratio
from mrrkit.operators.revenue import FIRST_MONTH, LAST_MONTH

# Days after a month's end in which its billing may still arrive.
GRACE_DAYS = 30


def subscription_spells(e: DataFrame) -> DataFrame:
    """One row per customer and run of calendar months with MRR above 0.

    ``spell`` numbers a customer's runs in time order, ``billed_mrr`` sums their MRR,
    and ``months_away`` counts the months until the next run, null if there is none.
    A month without ledger rows ends a run like an unpaid one.

    Months are numbered; within a run, a month's number less its turn among the
    customer's paid months stays the same. Windows only see one row per customer and
    month, so the rows of a very large customer are added up before.
    """
    paid = e.distinct().groupBy("customer_id", "month").agg(F.sum("mrr").cast("long").alias("mrr")).where("mrr > 0")
    number = F.substring("month", 1, 4).cast("int") * 12 + F.substring("month", 6, 2).cast("int")
    turn = F.row_number().over(Window.partitionBy("customer_id").orderBy("month"))
    runs = paid.select("*", number.alias("number"), (number - turn).alias("run")).groupBy("customer_id", "run").agg(
        F.min("month").alias("start_month"),
        F.max("month").alias("end_month"),
        F.min("number").alias("first"),
        F.max("number").alias("last"),
        F.sum("mrr").cast("long").alias("billed_mrr"),
    )
    in_order = Window.partitionBy("customer_id").orderBy("first")
    return runs.select(
        "customer_id",
        F.row_number().over(in_order).alias("spell"),
        "start_month",
        "end_month",
        (F.col("last") - F.col("first") + 1).alias("months"),
        "billed_mrr",
        (F.lead("first").over(in_order) - F.col("last") - 1).alias("months_away"),
    )


def return_share(spells: DataFrame, last_month: str = LAST_MONTH) -> DataFrame:
    """Of the runs that ended before ``last_month``, how many were followed by another."""
    counts = spells.agg(F.count_if(F.col("end_month") < last_month).alias("ended"), F.count("months_away").alias("returned"))
    return counts.select("*", ratio(F.col("returned"), F.col("ended")).alias("return_share"))


def deadline_seconds(month: Column | str, grace_days: int = GRACE_DAYS) -> Column:
    """When a month's billing is overdue, in seconds since the epoch."""
    return month_end_epoch_seconds(month) + F.lit(grace_days * 86400)


def silent_customers(e: DataFrame, months: Column | None = None, grace_days: int = GRACE_DAYS) -> DataFrame:
    """Customers who paid for a month, but of whom no row for the next had been loaded
    ``grace_days`` after its end.

    One row per customer and such ``month``: ``last_mrr``, their MRR of the month before
    as known at that deadline, and ``arrived_at``, when the first row came after all.
    ``months`` is a condition on ``month`` that limits which are looked at.

    Every row is stacked at its own month, where it breaks the silence, and at the next,
    where it makes a row expected; one aggregation per customer and month does the rest.
    """
    nothing = F.lit(None)
    own = F.struct(F.col("month"), nothing.cast("long").alias("before"), F.col("loaded_at").alias("arrived"))
    next_month = F.struct(shift_month("month", 1).alias("month"), F.col("mrr").alias("before"), nothing.cast("timestamp").alias("arrived"))
    stacked = e.distinct().select("customer_id", "loaded_at", F.inline(F.array(own, next_month)))
    in_range = (F.col("month") > FIRST_MONTH) & (F.col("month") <= LAST_MONTH)
    due = deadline_seconds("month", grace_days) * 1_000_000
    in_time = F.unix_micros("loaded_at") <= due
    found = stacked.where(in_range if months is None else in_range & months).groupBy("customer_id", "month").agg(
        F.sum(F.when(in_time, F.col("before"))).cast("long").alias("last_mrr"), F.min("arrived").alias("arrived_at")
    )
    return found.where((F.col("last_mrr") > 0) & (F.col("arrived_at").isNull() | (F.unix_micros("arrived_at") > due)))
