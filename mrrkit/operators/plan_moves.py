"""Moves between plans, and the MRR they gain or lose.

A customer's plan in a month is that of their latest plan change up to then, or
the snapshot's plan where there is none. Changes are gathered into one short
list per customer, so a month's plan is found inside the task that makes the
month's row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mrrkit.functions.months import month_start, month_text, shift_month
from mrrkit.operators.customers import SNAPSHOT_DATE, unique_customers
from mrrkit.operators.ledger import month_mrr, movement_type, run_bounds, seat_offsets_by_customer
from mrrkit.operators.revenue import FIRST_MONTH


def _with_changes(c: DataFrame, plan_changes: DataFrame) -> DataFrame:
    known = plan_changes.where(F.col("plan").isNotNull())
    changes = known.groupBy("customer_id").agg(F.collect_set(F.struct("month", "plan")).alias("_changes"))
    return c.join(changes, on="customer_id", how="left")


def _plan_in(month: Column) -> Column:
    latest = F.array_max(F.filter("_changes", lambda change: change["month"] <= month))
    return F.coalesce(latest["plan"], F.col("plan"))


def plan_migration_matrix(c: DataFrame, plan_changes: DataFrame, as_of: dt.date = SNAPSHOT_DATE) -> DataFrame:
    """Customers per month, plan of the month before and plan of the month, those
    who stayed included. Both months must be paid, which a churn month is not."""
    start, end = run_bounds(as_of)
    second = F.add_months(start, 1)
    last = F.when(F.col("churn_date").isNull(), end).otherwise(F.add_months(end, -1))
    runs = _with_changes(unique_customers(c, "signup_date", "churn_date", "plan"), plan_changes).where(second <= last)
    months = runs.select("plan", "_changes", F.explode(F.sequence(second, last, F.expr("interval 1 month"))).alias("_month_dt"))
    month = month_text("_month_dt")
    moves = months.select(month.alias("month"), _plan_in(shift_month(month, -1)).alias("from_plan"), _plan_in(month).alias("to_plan"))
    return moves.groupBy("month", "from_plan", "to_plan").agg(F.count(F.lit(1)).alias("customers"))


def build_ledger_by_plan(
    c: DataFrame, plans: DataFrame, plan_changes: DataFrame, seat_changes: DataFrame, as_of: dt.date = SNAPSHOT_DATE
) -> DataFrame:
    """The ledger of :func:`mrrkit.operators.ledger.build_mrr_events`, with each
    month's own plan and its price. A plan without a price gives a null MRR."""
    start, end = run_bounds(as_of)
    customers = _with_changes(unique_customers(c, "signup_date", "churn_date", "plan", "channel", "seats"), plan_changes)
    customers = customers.join(seat_offsets_by_customer(seat_changes), on="customer_id", how="left")
    months = customers.where(start <= end).select("*", F.explode(F.sequence(start, end, F.expr("interval 1 month"))).alias("_month_dt"))
    month = month_text("_month_dt")
    own = months.withColumns({"_plan": _plan_in(month), "_plan_before": _plan_in(shift_month(month, -1))})
    own = own.join(plans.select(F.col("plan").alias("_plan"), F.col("price").alias("_price")), on="_plan", how="left")
    own = own.join(plans.select(F.col("plan").alias("_plan_before"), F.col("price").alias("_price_before")), on="_plan_before", how="left")

    mrr, previous_mrr = month_mrr(month, "_price"), month_mrr(shift_month(month, -1), "_price_before")
    is_churn_month = F.col("churn_date").isNotNull() & (F.col("_month_dt") == end)
    return own.select(
        "customer_id",
        month.alias("month"),
        F.col("_plan").alias("plan"),
        "channel",
        F.when(is_churn_month, F.lit(0).cast("long")).otherwise(mrr).alias("mrr"),
        movement_type(mrr, previous_mrr, F.col("_month_dt") == start, is_churn_month).alias("event_type"),
    )


def mrr_change_causes(ledger: DataFrame) -> DataFrame:
    """MRR gained and lost per month by customers whose plan changed since the
    month before, and by those who kept it. ``ledger`` has one row for each
    customer and month; churned rows count for neither."""
    run = Window.partitionBy("customer_id").orderBy("month")
    before = F.lag(F.struct("month", "plan", "mrr")).over(run)
    pairs = ledger.select("*", before.alias("before")).where(
        (F.col("event_type") != "churned") & (F.col("before.month") == shift_month(F.col("month"), -1))
    )
    change = F.col("mrr") - F.col("before.mrr")
    moved = F.col("plan") != F.col("before.plan")

    def total(where: Column, amount: Column) -> Column:
        return F.sum(F.when(where & (amount > 0), amount).otherwise(0)).cast("long")

    return pairs.groupBy("month").agg(
        total(moved, change).alias("plan_expansion_mrr"),
        total(moved, -change).alias("plan_contraction_mrr"),
        total(~moved, change).alias("seat_expansion_mrr"),
        total(~moved, -change).alias("seat_contraction_mrr"),
    )


def plan_transitions(c: DataFrame, plan_changes: DataFrame, as_of: dt.date = SNAPSHOT_DATE) -> DataFrame:
    """Over all paid months before that of ``as_of``: ``customers`` per plan and plan of
    the month after, ``to_plan``, which is null for those who no longer pay then."""
    start, end = run_bounds(as_of)
    last = F.when(F.col("churn_date").isNull(), end).otherwise(F.add_months(end, -1))
    runs = _with_changes(unique_customers(c, "signup_date", "churn_date", "plan"), plan_changes).where(start <= last)
    months = runs.select("plan", "_changes", last.alias("_last"), F.explode(F.sequence(start, last, F.expr("interval 1 month"))).alias("_month_dt"))
    month = month_text("_month_dt")
    to_plan = F.when(F.col("_month_dt") < F.col("_last"), _plan_in(shift_month(month, 1)))
    known = months.where(month < F.lit(f"{as_of:%Y-%m}"))
    return known.select(_plan_in(month).alias("from_plan"), to_plan.alias("to_plan")).groupBy("from_plan", "to_plan").agg(F.count(F.lit(1)).alias("customers"))


def paying_now(c: DataFrame, plan_changes: DataFrame, as_of: dt.date = SNAPSHOT_DATE) -> DataFrame:
    """Customers paying in the month of ``as_of`` and their mean MRR, per plan in force."""
    start, end = run_bounds(as_of)
    last = F.when(F.col("churn_date").isNull(), end).otherwise(F.add_months(end, -1))
    month = F.lit(f"{as_of:%Y-%m}")
    paying = _with_changes(unique_customers(c, "signup_date", "churn_date", "plan", "mrr"), plan_changes).where((start <= last) & (month_text(last) == month))
    return paying.groupBy(_plan_in(month).alias("plan")).agg(F.count(F.lit(1)).alias("customers"), F.avg("mrr").alias("mean_mrr"))


def mrr_state_forecast(c: DataFrame, plans: DataFrame, plan_changes: DataFrame, as_of: dt.date = SNAPSHOT_DATE, months: int = 12) -> DataFrame:
    """Expected customers and MRR per plan in each of the ``months`` after ``as_of``.

    The shares of customers who stayed on a plan, moved and left from one month to the
    next are taken to hold on; new signups are not forecast. A plan that never had
    customers keeps what it has. MRR is the expected number of customers times the
    mean MRR of those on the plan now, null if there are none.

    What is collected has one row for each two plans.
    """
    moves: dict[str, dict[str | None, int]] = {}
    for r in plan_transitions(c, plan_changes, as_of).collect():
        moves.setdefault(r.from_plan, {})[r.to_plan] = r.customers
    now = {r.plan: r for r in paying_now(c, plan_changes, as_of).collect()}
    catalogue = [r.plan for r in plans.select("plan").collect()]
    expected = {plan: float(r.customers) for plan, r in now.items()}
    rows = []
    for ahead in range(1, months + 1):
        following: dict[str, float] = {}
        for plan, customers in expected.items():
            to = moves.get(plan, {plan: 1})
            for target, n in to.items():
                if target is not None:
                    following[target] = following.get(target, 0.0) + customers * n / sum(to.values())
        expected = following
        number = as_of.year * 12 + as_of.month - 1 + ahead
        for plan in catalogue:
            customers = expected.get(plan, 0.0)
            rows.append((f"{number // 12}-{number % 12 + 1:02d}", plan, customers, customers * now[plan].mean_mrr if plan in now else None))
    return c.sparkSession.createDataFrame(rows, "month string, plan string, expected_customers double, expected_mrr double")


def plan_paths(plan_changes: DataFrame, one_in: int = 1000) -> DataFrame:
    """Sequences of plans that at least one in ``one_in`` customers went through, with
    the number of such customers and their share of all who have a path.

    A path has a customer's plans in month order; withdrawn requests (null) and repeats
    of the plan before are left out. A sequence occurs in a path if its plans stand
    there in this order, with or without others between them.
    """
    in_order = F.array_sort(F.collect_list(F.struct("month", "plan")))
    steps = plan_changes.where(F.col("plan").isNotNull()).groupBy("customer_id").agg(in_order.alias("steps")).select(F.col("steps.plan").alias("plans"))
    moved = F.filter("plans", lambda plan, i: (i == 0) | (plan != F.col("plans")[F.greatest(i - 1, F.lit(0))]))
    paths = steps.select(F.transform(moved, lambda plan: F.array(plan)).alias("sequence")).persist()
    total = paths.count()
    # The exact limit is applied below; no path is longer than the calendar.
    search = PrefixSpan(minSupport=0.999 / one_in, maxPatternLength=1000)
    found = search.findFrequentSequentialPatterns(paths).where(F.col("freq") * one_in >= total)
    paths.unpersist()
    return found.select(F.array_join(F.flatten("sequence"), " > ").alias("sequence"), F.col("freq").alias("customers"), (F.col("freq") / F.lit(total)).alias("share"))


def upgrade_retention(
    c: DataFrame, plans: DataFrame, plan_changes: DataFrame, as_of: dt.date = SNAPSHOT_DATE, first_month: str = FIRST_MONTH, later: int = 6
) -> DataFrame:
    """Whether customers who change plan stay longer than those who keep it.

    Every paid month that follows a paid month counts once, by the plan before and by
    whether the new plan's price is higher (``upgrade``), lower (``downgrade``) or the same
    (``stay``). ``lost`` are those who don't pay ``later`` months on. So customers who
    move are compared with others who were still there then. Months too late to tell are
    left out, and so are plans without a price.
    """
    start, end = run_bounds(as_of)
    last = F.when(F.col("churn_date").isNull(), end).otherwise(F.add_months(end, -1))
    begin = F.greatest(F.add_months(start, 1), F.add_months(month_start(F.lit(first_month)), 1))
    until = F.least(last, F.add_months(F.trunc(F.lit(as_of), "MM"), -later))
    runs = _with_changes(unique_customers(c, "signup_date", "churn_date", "plan"), plan_changes).where(begin <= until)
    months = runs.select("plan", "_changes", last.alias("_last"), F.explode(F.sequence(begin, until, F.expr("interval 1 month"))).alias("_month_dt"))
    month = month_text("_month_dt")
    pairs = months.select(
        _plan_in(shift_month(month, -1)).alias("from_plan"), _plan_in(month).alias("to_plan"), (F.add_months("_month_dt", later) > F.col("_last")).alias("lost")
    )
    counts = pairs.groupBy("from_plan", "to_plan").agg(F.count(F.lit(1)).alias("n"), F.count_if("lost").alias("lost"))
    for side in ("from", "to"):
        counts = counts.join(plans.select(F.col("plan").alias(f"{side}_plan"), F.col("price").alias(f"{side}_price")), on=f"{side}_plan")
    change = F.col("to_price") - F.col("from_price")
    move = F.when(change > 0, "upgrade").when(change < 0, "downgrade").otherwise("stay")
    sums = counts.groupBy("from_plan", move.alias("move")).agg(F.sum("n").alias("customer_months"), F.sum("lost").alias("lost"))
    return sums.select("*", (F.col("lost") / F.col("customer_months")).alias("lost_share"))
