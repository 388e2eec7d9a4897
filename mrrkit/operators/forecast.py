"""Examples for forecasting churn from the ledger alone.

An example is a customer in a month that they pay for. Its features use the ledger
up to that month and its label the month after, so what is learned from them holds
for a month whose future is not known yet. The customer snapshot has no part in it:
its tenure and satisfaction score depend on how things went.
"""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mrrkit.functions.months import shift_month
from mrrkit.functions.rules import tier_rank

FEATURES = (
    "mrr",
    "plan_tier",
    "channel_code",
    "rows",
    "months_known",
    "months_paid",
    "months_missing",
    "last_change",
    "rises",
    "falls",
    "months_since_change",
    "share_of_peak",
)

# Months before the last one that test the model.
TEST_MONTHS = 3

# Codes of channels come from a hash, so that no later row can change them.
CHANNEL_CODES = 1009


def forecast_examples(e: DataFrame) -> DataFrame:
    """One row per customer and month with MRR above 0: ``FEATURES`` and ``lost``, 1 if
    the next calendar month's MRR is 0 and null in the ledger's last month.

    Rows of later months change ``lost`` alone. The ledger is reduced to one row per
    customer and month first, so no customer's history is longer than the calendar.
    """
    main = F.max(F.struct("mrr", "plan", "channel"))
    levels = e.distinct().groupBy("customer_id", "month").agg(F.sum("mrr").cast("long").alias("mrr"), F.count(F.lit(1)).alias("rows"), main.alias("main"))
    number = (F.substring("month", 1, 4).cast("int") * 12 + F.substring("month", 6, 2).cast("int")).alias("number")
    levels = levels.select("*", number)

    history = Window.partitionBy("customer_id").orderBy("month")
    so_far = history.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    change = F.col("mrr") - F.coalesce(F.lag("mrr").over(history), F.col("mrr"))
    staged = levels.select(
        "*",
        change.alias("last_change"),
        F.lead("month").over(history).alias("next_month"),
        F.lead("mrr").over(history).alias("next_mrr"),
        F.min("number").over(so_far).alias("first_number"),
        F.max("mrr").over(so_far).alias("peak"),
    )
    count = lambda condition: F.sum(condition.cast("int")).over(so_far).cast("double")
    next_paid = (F.col("next_month") == shift_month("month", 1)) & (F.col("next_mrr") > 0)
    last_month = e.agg(F.max("month")).scalar()
    known = F.col("number") - F.col("first_number")
    changed = F.max(F.when(F.col("last_change") != 0, F.col("number"))).over(so_far)
    features = {
        "plan_tier": F.coalesce(tier_rank(F.col("main.plan")), F.lit(0)),
        "channel_code": F.when(F.col("main.channel").isNull(), -1).otherwise(F.pmod(F.crc32(F.col("main.channel").cast("binary")), F.lit(CHANNEL_CODES))),
        "months_known": known,
        "months_paid": count(F.col("mrr") > 0),
        "months_missing": known + 1 - count(F.lit(True)),
        "rises": count(F.col("last_change") > 0),
        "falls": count(F.col("last_change") < 0),
        "months_since_change": F.col("number") - F.coalesce(changed, F.col("first_number")),
        "share_of_peak": F.col("mrr") / F.greatest("peak", F.lit(1)),
    }
    columns = [features.get(c, F.col(c)).cast("double").alias(f"_{c}") for c in FEATURES]
    lost = F.when(F.col("month") < last_month, F.coalesce(~next_paid, F.lit(True)).cast("int"))
    paid = staged.select("customer_id", "month", F.col("mrr").alias("level"), *columns, lost.alias("lost")).where("level > 0")
    return paid.select("customer_id", "month", *[F.col(f"_{c}").alias(c) for c in FEATURES], "lost")


def forecast_input(examples: DataFrame) -> DataFrame:
    """``examples`` with the columns that the churn classifier is fitted to."""
    assembled = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(examples)
    return assembled.withColumn("label", F.col("lost").cast("double"))
