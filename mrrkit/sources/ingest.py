"""Loading checks: split clean rows from rows that break the tables' rules.

Both checks are single passes of aggregations and per-customer windows over
one row per customer-month, and both write their results as tables: clean rows
to one folder, violations (key and rule name) to a quarantine folder.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mrrkit.functions.months import month_start, month_text
from mrrkit.operators.customers import unique_customers


def _broken_rules(rules: dict[str, Column]) -> Column:
    """Array of the names of the rules whose condition is true."""
    flagged = F.array(*[F.when(cond, F.lit(name)) for name, cond in rules.items()])
    return F.filter(flagged, lambda r: r.isNotNull())


def check_customers(c: DataFrame, plans: DataFrame) -> DataFrame:
    """Distinct customers with ``broken_rules``: the rules each one breaks.

    * ``churn_flag_mismatch``: churned is 1 without a churn date, or 0 with one.
    * ``unknown_plan``: the plan is not in the catalogue.
    * ``mrr_mismatch``: MRR differs from the plan's price x seats.
    """
    catalogue = plans.select("plan", F.col("price").alias("_price"))
    customers = unique_customers(c).join(catalogue, on="plan", how="left")
    rules = {
        "churn_flag_mismatch": ((F.col("churned") == 1) & F.col("churn_date").isNull())
        | ((F.col("churned") == 0) & F.col("churn_date").isNotNull()),
        "unknown_plan": F.col("_price").isNull(),
        "mrr_mismatch": F.col("_price").isNotNull()
        & ~F.col("mrr").eqNullSafe(F.col("_price") * F.col("seats")),
    }
    return customers.withColumn("broken_rules", _broken_rules(rules)).drop("_price")


def clean_customers(checked: DataFrame) -> DataFrame:
    return checked.where(F.size("broken_rules") == 0).drop("broken_rules")


def customer_violations(checked: DataFrame) -> DataFrame:
    return checked.select("customer_id", F.explode("broken_rules").alias("rule"))


def counted_rows(e: DataFrame) -> DataFrame:
    """Distinct ledger rows with ``_copies``, how often each was loaded."""
    return e.groupBy(*e.columns).agg(F.count(F.lit(1)).alias("_copies"))


def ledger_violations(e: DataFrame) -> DataFrame:
    """One row per (customer_id, month, rule) the raw ledger breaks.

    * ``repeated_row``: a row loaded more than once, all columns equal.
    * ``repeated_key``: a customer-month carried by several different rows.
    * ``gap``: a month missing strictly between a customer's first and last.
    * ``churn_not_last``: a churned row before the customer's last month.
    * ``churn_nonzero``: a churned row with MRR other than 0.
    * ``null_event_type``: a row without an event type.

    Rows are first reduced to distinct rows with their copy counts, then to one
    row per customer-month; only that reduced table is windowed by customer.
    """
    return violations_of_counted(counted_rows(e))


def violations_of_counted(rows: DataFrame) -> DataFrame:
    """:func:`ledger_violations` from the output of :func:`counted_rows`."""
    is_churn = F.col("event_type") == "churned"
    per_month = rows.groupBy("customer_id", "month").agg(
        F.max(F.col("_copies") > 1).alias("_repeated_row"),
        (F.count(F.lit(1)) > 1).alias("_repeated_key"),
        F.max(F.coalesce(is_churn, F.lit(False))).alias("_churned"),
        F.max(F.coalesce(is_churn & (F.col("mrr") != 0), F.lit(False))).alias("_churn_nonzero"),
        F.max(F.col("event_type").isNull()).alias("_null_event"),
    )
    by_customer = Window.partitionBy("customer_id")
    ordered = by_customer.orderBy(month_start("month"))
    staged = per_month.select(
        "*",
        F.max(month_start("month")).over(by_customer).alias("_last"),
        F.lead(month_start("month")).over(ordered).alias("_next"),
    )
    flags = staged.select(
        "customer_id",
        "month",
        _broken_rules(
            {
                "repeated_row": F.col("_repeated_row"),
                "repeated_key": F.col("_repeated_key"),
                "churn_not_last": F.col("_churned") & (month_start("month") < F.col("_last")),
                "churn_nonzero": F.col("_churn_nonzero"),
                "null_event_type": F.col("_null_event"),
            }
        ).alias("_rules"),
        # Months strictly between this month and the next month present.
        F.when(
            F.add_months(month_start("month"), 1) < F.col("_next"),
            F.sequence(
                F.add_months(month_start("month"), 1),
                F.add_months(F.col("_next"), -1),
                F.expr("interval 1 month"),
            ),
        ).alias("_gaps"),
    )
    in_month = flags.select("customer_id", "month", F.explode("_rules").alias("rule"))
    gaps = (
        flags.where(F.col("_gaps").isNotNull())
        .select("customer_id", F.explode("_gaps").alias("_gap_month"))
        .select("customer_id", month_text("_gap_month").alias("month"), F.lit("gap").alias("rule"))
    )
    return in_month.unionByName(gaps)
