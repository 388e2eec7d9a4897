"""A history of the customer snapshot, made of its changes from export to export.

A change says that from an export on, a customer has another plan or churn flag, is new,
or is no longer listed. Customers who stay as they are add nothing, so the table grows
with what happens to them and not with the number of exports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CHANGES = "customer_id string, plan string, churned int, listed boolean, month string, month_before string"


def export_changes(changes: DataFrame, export: DataFrame, month: str, month_before: str | None) -> DataFrame:
    """What ``export``, that of ``month``, changes for customers as ``changes`` left them.
    ``month_before`` is that of the export before it, null for the first.

    Repeated rows of an export count once. If they contradict each other, that with the
    last plan in text order holds. Rows without a customer are left out."""
    # Both tables are added up at once, so that each customer's rows are sorted and moved once.
    now = F.struct(F.lit(True).alias("listed"), "plan", F.col("churned").cast("int").alias("churned"))
    rows = export.where(F.col("customer_id").isNotNull()).select("customer_id", now.alias("now"))
    known = changes.select("customer_id", F.struct("month", F.struct("listed", "plan", "churned").alias("state")).alias("last"))
    both = known.unionByName(rows, allowMissingColumns=True).groupBy("customer_id").agg(F.max("last")["state"].alias("was"), F.max("now").alias("now"))
    gone = F.struct(F.lit(False).alias("listed"), F.lit(None).cast("string").alias("plan"), F.lit(None).cast("int").alias("churned"))
    return (
        both.withColumn("now", F.coalesce("now", gone))
        .where(~F.col("now").eqNullSafe(F.col("was")))
        .select("customer_id", "now.plan", "now.churned", "now.listed", F.lit(month).alias("month"), F.lit(month_before).cast("string").alias("month_before"))
    )


def customer_periods(changes: DataFrame) -> DataFrame:
    """One row per customer and longest run of exports with the same plan and churn flag:
    the months of its first and last export, the latter null while the run goes on."""
    until = F.lead("month_before").over(Window.partitionBy("customer_id").orderBy("month"))
    runs = changes.select("*", until.alias("valid_to")).where("listed")
    return runs.select("customer_id", "plan", "churned", F.col("month").alias("valid_from"), "valid_to")


def customers_in(periods: DataFrame, month: str) -> DataFrame:
    """The export of ``month`` as :func:`customer_periods` has it."""
    valid = (F.col("valid_from") <= month) & (F.col("valid_to").isNull() | (F.col("valid_to") >= month))
    return periods.where(valid).select("customer_id", "plan", "churned")
