"""Revenue metrics over the MRR ledger.

Ledger rows are month levels, not changes. Repeated identical rows are one
load applied twice, so every metric starts from the distinct rows. Spark plans
``distinct`` as a map-side partial aggregate before its shuffle, so even a
group of copies holding a third of the ledger reaches the reducers as one row
per map task.

Customers can have several rows per month (a reseller billed per end-client
subscription holds a large share of the ledger). Metrics that pair a month with
the next first reduce each side to one row per customer-month, so the pairing
join never sees a hot key and never materialises a row-by-row product.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mrrkit.functions.months import (
    calendar_months,
    month_end_epoch_seconds,
    month_start,
    month_text,
    shift_month,
)
from mrrkit.functions.rounding import ratio, round_ratio

EVENT_TYPES = ("new", "expansion", "contraction", "recurring", "churned")
REVENUE_EVENT_TYPES = ("new", "recurring", "expansion", "contraction")
FIRST_MONTH = "2022-01"
LAST_MONTH = "2024-12"


def is_billable(event_type: Column | None = None) -> Column:
    """A row carries revenue when its event type is set and is not ``churned``."""
    event_type = F.col("event_type") if event_type is None else event_type
    return event_type.isNotNull() & (event_type != "churned")


def billable_events(e: DataFrame) -> DataFrame:
    """Distinct ledger rows that carry revenue (churned and untyped rows dropped)."""
    return e.distinct().where(is_billable())


def _sum_if(condition: Column, value: str = "mrr") -> Column:
    return F.sum(F.when(condition, F.col(value)).otherwise(F.lit(0))).cast("long")


def mrr_summary(e: DataFrame) -> DataFrame:
    """Per month: MRR of each movement type, total MRR and distinct customers.

    Movement MRR are month levels summed by type; ``churned_mrr`` is summed like
    the others (churned rows carry 0). Untyped rows count in the total only.
    ``active_customers`` is an exact distinct count and includes customers whose
    row that month is ``churned``.
    """
    return (
        e.distinct()
        .groupBy("month")
        .agg(
            _sum_if(F.col("event_type") == "recurring").alias("recurring_mrr"),
            _sum_if(F.col("event_type") == "new").alias("new_mrr"),
            _sum_if(F.col("event_type") == "expansion").alias("expansion_mrr"),
            _sum_if(F.col("event_type") == "contraction").alias("contraction_mrr"),
            _sum_if(F.col("event_type") == "churned").alias("churned_mrr"),
            F.sum("mrr").cast("long").alias("total_mrr"),
            F.count_distinct("customer_id").alias("active_customers"),
        )
        .orderBy("month")
    )


def approx_active_customers(e: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """Approximate distinct customers per month (HyperLogLog++).

    For dashboards over very large ledgers: a fixed-size sketch per month
    instead of an exact distinct count's extra shuffle of customer keys.
    """
    return (
        e.groupBy("month")
        .agg(F.approx_count_distinct("customer_id", rsd=relative_sd).cast("double").alias("active_customers"))
        .orderBy("month")
    )


def movement_totals(e: DataFrame) -> DataFrame:
    """The ledger with one row per month and event type, holding their MRR.

    :func:`mrr_trend`, :func:`peak_mrr_month` and :func:`mrr_composition` only add up
    MRR by these columns, so they return the same from it as from the whole ledger,
    whose copies are then looked for once and not by each of them."""
    return e.distinct().groupBy("month", "event_type").agg(F.sum("mrr").cast("long").alias("mrr"))


def mrr_trend(e: DataFrame) -> DataFrame:
    """Billable MRR per month, with the month as a date and MRR in millions."""
    monthly = billable_events(e).groupBy("month").agg(F.sum("mrr").cast("long").alias("mrr"))
    return monthly.select(
        "month",
        "mrr",
        month_start("month").alias("month_dt"),
        (F.col("mrr") / F.lit(1_000_000.0)).alias("mrr_m"),
    ).orderBy("month")


def arpa_trend(e: DataFrame) -> DataFrame:
    """Average revenue per paying account per month: billable MRR over the
    distinct customers with a billable row that month."""
    monthly = billable_events(e).groupBy("month").agg(
        F.sum("mrr").cast("long").alias("mrr"), F.count_distinct("customer_id").alias("paying_customers")
    )
    return monthly.select(
        "month", "mrr", "paying_customers", ratio(F.col("mrr"), F.col("paying_customers")).alias("arpa")
    ).orderBy("month")


def mrr_trend_by_plan(e: DataFrame) -> DataFrame:
    """Billable MRR and distinct paying customers per ledger plan and month."""
    return billable_events(e).groupBy("plan", "month").agg(
        F.sum("mrr").cast("long").alias("mrr"), F.count_distinct("customer_id").alias("customers")
    )


def peak_mrr_month(e: DataFrame) -> DataFrame:
    """The month with the highest billable MRR; the earliest wins a tie."""
    return (
        mrr_trend(e)
        .orderBy(F.col("mrr").desc(), F.col("month").asc())
        .limit(1)
        .select("month_dt", "mrr_m")
    )


def mrr_by_event_type(e: DataFrame) -> DataFrame:
    """MRR per month and event type, churned included, untyped rows left out."""
    return (
        e.distinct()
        .where(F.col("event_type").isNotNull())
        .groupBy("month", "event_type")
        .agg(F.sum("mrr").cast("long").alias("mrr"))
    )


def mrr_composition(e: DataFrame, event_types: tuple[str, ...] = REVENUE_EVENT_TYPES) -> DataFrame:
    """Monthly MRR with one column per revenue-carrying event type (0 when
    absent), for a stacked chart. A month with only churned rows is all zeros.

    The type list is fixed, so the pivot needs no extra job to discover values.
    """
    by_type = mrr_by_event_type(e)
    wide = by_type.groupBy("month").agg(
        *[_sum_if(F.col("event_type") == t).alias(t) for t in event_types]
    )
    return wide.select(month_start("month").alias("month_dt"), *event_types).orderBy("month_dt")


def ledger_profile(e: DataFrame) -> DataFrame:
    """Per event type (null is its own row): distinct rows, customers, months and
    MRR, to check a ledger against expected totals."""
    return e.distinct().groupBy("event_type").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("customer_id").alias("customers"),
        F.count_distinct("month").alias("months"),
        F.sum("mrr").cast("long").alias("mrr"),
    )


def late_rows_by_month(e: DataFrame, late_after_days: int = 30) -> DataFrame:
    """How late rows arrive per month, all loaded rows counted.

    A row's delay is ``loaded_at`` minus the month's end (midnight UTC starting
    the next month). ``late_rows`` counts delays above ``late_after_days``.
    """
    delay_seconds = (
        F.unix_micros(F.col("loaded_at")) / F.lit(1_000_000.0) - month_end_epoch_seconds("month")
    )
    return (
        e.select("month", delay_seconds.alias("_delay"))
        .groupBy("month")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("_delay") > F.lit(late_after_days * 86400.0)).alias("late_rows"),
            (F.max("_delay") / F.lit(86400.0)).alias("max_delay_days"),
        )
    )


def classify_movements(e: DataFrame) -> DataFrame:
    """Recompute each customer's monthly movement type from the MRR levels.

    Distinct rows are summed per customer-month; each is compared with the
    customer's nearest earlier month present: ``new`` when there is none or it
    was 0, then ``expansion``, ``contraction`` or ``recurring``. No churn
    override, so a churned month (MRR 0) shows as ``contraction``.

    The window is keyed by customer after the per-month reduction, so each
    window partition holds at most one row per calendar month.
    """
    levels = e.distinct().groupBy("customer_id", "month").agg(F.sum("mrr").cast("long").alias("mrr"))
    previous = F.lag("mrr").over(Window.partitionBy("customer_id").orderBy("month"))
    event_type = (
        F.when(previous.isNull() | (previous == 0), "new")
        .when(F.col("mrr") > previous, "expansion")
        .when(F.col("mrr") < previous, "contraction")
        .otherwise("recurring")
    )
    return levels.select("customer_id", "month", "mrr", event_type.alias("event_type"))


def _stack_with_next_month(rows: DataFrame, current: dict[str, Column], following: dict[str, Column]) -> DataFrame:
    """Each row twice: at its own month carrying ``current`` values, and at the
    month before carrying ``following`` values, so that one aggregation per
    customer-month sees a month and its next month side by side. This replaces
    a self-join and reads the ledger once."""
    zero = F.lit(0).cast("long")
    names = list(current) + list(following)
    own = F.struct(F.col("month").alias("month"), *[current.get(n, zero).cast("long").alias(n) for n in names])
    before = F.struct(
        shift_month("month", -1).alias("month"), *[following.get(n, zero).cast("long").alias(n) for n in names]
    )
    return rows.select("customer_id", F.inline(F.array(own, before)))


def _pair_totals(e: DataFrame, by_plan: bool = False) -> DataFrame:
    """Per customer-month (and starting plan), the four totals NRR pairs need.

    A pair joins a billable row of month m with any row of the same customer in
    month m + 1; with ``a`` billable rows and ``b`` next-month rows a customer
    has ``a x b`` pairs. Sums over pairs factorise: starting = (billable MRR)
    x b and ending = a x (next-month MRR), so pairs are never materialised.
    """
    rows = e.distinct()
    billable = is_billable()
    if not by_plan:
        stacked = _stack_with_next_month(
            rows.select("customer_id", "month", "mrr", billable.alias("_billable")),
            current={
                "_a": F.col("_billable").cast("long"),
                "_a_mrr": F.when(F.col("_billable"), F.col("mrr")).otherwise(0),
            },
            following={"_b": F.lit(1), "_b_mrr": F.col("mrr")},
        )
        return stacked.groupBy("customer_id", "month").agg(
            *[F.sum(c).cast("long").alias(c) for c in ("_a", "_a_mrr", "_b", "_b_mrr")]
        )
    # Per plan: the starting side keeps its plan, the next month is summed over
    # all plans. Both come from one aggregate of the distinct rows; after it, a
    # customer has at most one row per month and plan, few enough for a window.
    per_plan = rows.where(F.col("customer_id").isNotNull() & F.col("month").isNotNull()).groupBy("customer_id", "month", "plan").agg(
        F.count_if(billable).alias("_a"),
        F.sum(F.when(billable, F.col("mrr")).otherwise(0)).cast("long").alias("_a_mrr"),
        F.count(F.lit(1)).alias("_n"),
        F.sum("mrr").cast("long").alias("_n_mrr"),
    )
    number = F.year(month_start("month")) * 12 + F.month(month_start("month"))
    following = Window.partitionBy("customer_id").orderBy("_number").rangeBetween(1, 1)
    paired = per_plan.withColumn("_number", number).select(
        "*", F.sum("_n").over(following).alias("_b"), F.sum("_n_mrr").over(following).alias("_b_mrr")
    )
    return paired.where((F.col("_a") > 0) & F.col("_b").isNotNull()).drop("_number")


def next_month_pairs(e: DataFrame) -> DataFrame:
    """Per customer and starting month: the NRR pair sums of that customer.

    ``starting_mrr`` sums the billable rows' MRR over all pairs with a row of
    the next calendar month, ``ending_mrr`` the next-month rows' MRR over the
    same pairs. Only customer-months with at least one pair appear; summed per
    month they give :func:`net_revenue_retention`.
    """
    pairs = _pair_totals(e).where((F.col("_a") > 0) & (F.col("_b") > 0))
    return pairs.select(
        "customer_id",
        "month",
        (F.col("_a_mrr") * F.col("_b")).cast("long").alias("starting_mrr"),
        (F.col("_a") * F.col("_b_mrr")).cast("long").alias("ending_mrr"),
    )


def _nrr(pairs: DataFrame, keys: list[str]) -> DataFrame:
    paired = pairs.where((F.col("_a") > 0) & (F.col("_b") > 0))
    sums = paired.groupBy(*keys).agg(
        F.sum(F.col("_a_mrr") * F.col("_b")).cast("long").alias("starting_mrr"),
        F.sum(F.col("_a") * F.col("_b_mrr")).cast("long").alias("ending_mrr"),
    )
    return sums.select(
        *keys,
        "starting_mrr",
        "ending_mrr",
        round_ratio(F.col("ending_mrr") * 100, F.col("starting_mrr"), 1).alias("nrr_pct"),
    )


def net_revenue_retention(e: DataFrame) -> DataFrame:
    """Month-on-month net revenue retention, labelled by the starting month.

    Over pairs of a billable row and a row of the same customer in the next
    calendar month (repeated keys multiply): NRR is 100 x ending / starting,
    half up to 1 place, null on a zero start. A customer absent next month adds
    to neither sum, so the last month has no row.
    """
    return _nrr(_pair_totals(e), ["month"]).orderBy("month")


def net_revenue_retention_by_plan(e: DataFrame) -> DataFrame:
    """:func:`net_revenue_retention` per plan of the starting row."""
    return _nrr(_pair_totals(e, by_plan=True), ["plan", "month"])


def customer_level_nrr(e: DataFrame) -> DataFrame:
    """NRR on customer-month MRR levels, so several rows per month count once.

    A customer counts in month m when they have a billable row in m and any
    row in m + 1; starting sums their whole level in m, ending their level in
    m + 1.
    """
    stacked = _stack_with_next_month(
        e.distinct().select("customer_id", "month", "mrr", is_billable().alias("_billable")),
        current={"_level": F.col("mrr"), "_billable": F.col("_billable").cast("long")},
        following={"_next_rows": F.lit(1), "_next_level": F.col("mrr")},
    )
    levels = stacked.groupBy("customer_id", "month").agg(
        *[F.sum(c).cast("long").alias(c) for c in ("_level", "_billable", "_next_rows", "_next_level")]
    )
    sums = (
        levels.where((F.col("_billable") > 0) & (F.col("_next_rows") > 0))
        .groupBy("month")
        .agg(
            F.sum("_level").cast("long").alias("starting_mrr"),
            F.sum("_next_level").cast("long").alias("ending_mrr"),
        )
    )
    return sums.select(
        "month",
        "starting_mrr",
        "ending_mrr",
        round_ratio(F.col("ending_mrr") * 100, F.col("starting_mrr"), 1).alias("nrr_pct"),
    ).orderBy("month")


def month_transitions(e: DataFrame, first_month: str = FIRST_MONTH, last_month: str = LAST_MONTH) -> DataFrame:
    """Per customer and calendar month in range: ``prev`` and ``cur`` levels.

    A level L(c, m) sums a customer's distinct rows in m (0 when absent; months
    before ``first_month`` count as 0). Each distinct row is stacked twice, at
    its own month as ``cur`` and at the next month as ``prev``, and summed per
    customer-month: one aggregation instead of an outer self-join.
    """
    rows = e.distinct().where((F.col("month") >= first_month) & (F.col("month") <= last_month))
    stacked = rows.select(
        "customer_id",
        F.explode(
            F.array(
                F.struct(F.col("month").alias("m"), F.col("mrr").alias("cur"), F.lit(0).cast("long").alias("prev")),
                F.struct(shift_month("month", 1).alias("m"), F.lit(0).cast("long").alias("cur"), F.col("mrr").alias("prev")),
            )
        ).alias("_s"),
    ).select("customer_id", F.col("_s.m").alias("month"), "_s.cur", "_s.prev")
    return (
        stacked.where(F.col("month") <= last_month)
        .groupBy("customer_id", "month")
        .agg(F.sum("prev").cast("long").alias("prev"), F.sum("cur").cast("long").alias("cur"))
    )


def _with_all_months(monthly: DataFrame, first_month: str, last_month: str, zero_cols: list[str]) -> DataFrame:
    """Left-join monthly results onto the calendar so empty months appear."""
    ends = monthly.sparkSession.range(1).select(F.lit(first_month).alias("_first"), F.lit(last_month).alias("_last"))
    calendar = ends.select(F.explode(calendar_months(F.col("_first"), F.col("_last"))).alias("month"))
    joined = calendar.join(monthly, on="month", how="left")
    return joined.select("month", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in zero_cols])


def mrr_bridge(e: DataFrame, first_month: str = FIRST_MONTH, last_month: str = LAST_MONTH) -> DataFrame:
    """Monthly MRR bridge with movements as changes:
    closing = opening + new + expansion - contraction - churned, for every
    calendar month from ``first_month`` to ``last_month``."""
    t = month_transitions(e, first_month, last_month)
    prev, cur = F.col("prev"), F.col("cur")
    monthly = t.groupBy("month").agg(
        F.sum("prev").cast("long").alias("opening_mrr"),
        _sum_if((prev == 0) & (cur > 0), "cur").alias("new_mrr"),
        F.sum(F.when((prev > 0) & (cur > prev), cur - prev).otherwise(0)).cast("long").alias("expansion_mrr"),
        F.sum(F.when((prev > 0) & (cur > 0) & (cur < prev), prev - cur).otherwise(0)).cast("long").alias("contraction_mrr"),
        _sum_if((prev > 0) & (cur == 0), "prev").alias("churned_mrr"),
        F.sum("cur").cast("long").alias("closing_mrr"),
    )
    cols = ["opening_mrr", "new_mrr", "expansion_mrr", "contraction_mrr", "churned_mrr", "closing_mrr"]
    return _with_all_months(monthly, first_month, last_month, cols).orderBy("month")


def monthly_churn_rate(e: DataFrame, first_month: str = FIRST_MONTH, last_month: str = LAST_MONTH) -> DataFrame:
    """True monthly logo churn: of the customers paying in the month before,
    the share paying nothing this month. One row per month after ``first_month``
    up to ``last_month``; the rate is null when nobody was paying."""
    t = month_transitions(e, first_month, last_month)
    monthly = t.groupBy("month").agg(
        F.count_if(F.col("prev") > 0).alias("starting_customers"),
        F.count_if((F.col("prev") > 0) & (F.col("cur") == 0)).alias("churned_customers"),
    )
    second = shift_month(F.lit(first_month), 1)
    filled = _with_all_months(monthly, first_month, last_month, ["starting_customers", "churned_customers"])
    return (
        filled.where(F.col("month") >= second)
        .select(
            "month",
            "starting_customers",
            "churned_customers",
            ratio(F.col("churned_customers"), F.col("starting_customers")).alias("churn_rate"),
        )
        .orderBy("month")
    )


def monthly_kpis(e: DataFrame) -> DataFrame:
    """One row per ledger month: total MRR and customers, billable MRR (0 when
    none) and NRR (null when the month has no next-month pairs).

    The distinct rows are added up once per customer and month, with the month after
    beside it; everything else comes from these sums."""
    billable = is_billable()
    stacked = _stack_with_next_month(
        e.distinct().select("customer_id", "month", "mrr", billable.alias("_billable")),
        current={
            "_n": F.lit(1),
            "_mrr": F.col("mrr"),
            "_a": F.col("_billable").cast("long"),
            "_a_mrr": F.when(F.col("_billable"), F.col("mrr")).otherwise(0),
        },
        following={"_b": F.lit(1), "_b_mrr": F.col("mrr")},
    )
    sums = stacked.groupBy("customer_id", "month").agg(*[F.sum(c).cast("long").alias(c) for c in ("_n", "_mrr", "_a", "_a_mrr", "_b", "_b_mrr")])
    paired = (F.col("_a") > 0) & (F.col("_b") > 0)
    monthly = sums.groupBy("month").agg(
        F.sum("_mrr").cast("long").alias("total_mrr"),
        F.count_if(F.col("_n") > 0).alias("active_customers"),
        F.sum("_a_mrr").cast("long").alias("billable_mrr"),
        F.sum(F.when(paired, F.col("_a_mrr") * F.col("_b"))).alias("_starting"),
        F.sum(F.when(paired, F.col("_a") * F.col("_b_mrr"))).alias("_ending"),
    )
    nrr = round_ratio(F.col("_ending") * 100, F.col("_starting"), 1).alias("nrr_pct")
    return monthly.where("active_customers > 0").select("month", "total_mrr", "active_customers", "billable_mrr", nrr).orderBy("month")


def _ledger_months(e: DataFrame) -> tuple[Column, Column]:
    """First and last month of a ledger, read when the result is."""
    return e.agg(F.min("month")).scalar(), e.agg(F.max("month")).scalar()


def gross_revenue_retention(e: DataFrame) -> DataFrame:
    """Monthly gross revenue retention: of last month's MRR, the share kept
    this month ignoring expansion, 100 x (opening - contraction - churned) /
    opening, half up to 1 place; null when nothing was billed the month before.
    Built on :func:`mrr_bridge`."""
    bridge = mrr_bridge(e, *_ledger_months(e))
    retained = F.col("opening_mrr") - F.col("contraction_mrr") - F.col("churned_mrr")
    return bridge.select(
        "month",
        "opening_mrr",
        retained.cast("long").alias("retained_mrr"),
        round_ratio(retained * 100, F.col("opening_mrr"), 1).alias("grr_pct"),
    ).orderBy("month")


def quick_ratio(e: DataFrame) -> DataFrame:
    """Monthly SaaS quick ratio: MRR gained (new + expansion) over MRR lost
    (contraction + churned); null in a month that lost nothing. Built on
    :func:`mrr_bridge`."""
    bridge = mrr_bridge(e, *_ledger_months(e))
    gained = F.col("new_mrr") + F.col("expansion_mrr")
    lost = F.col("contraction_mrr") + F.col("churned_mrr")
    return bridge.select(
        "month",
        gained.cast("long").alias("gained_mrr"),
        lost.cast("long").alias("lost_mrr"),
        ratio(gained, lost).alias("quick_ratio"),
    ).orderBy("month")


def mrr_restatements(e: DataFrame) -> DataFrame:
    """Each month's MRR as it was known at the end of every later month.

    A row is known from the calendar month (UTC) in which it was loaded. One row per
    ledger month and later month up to that of the last load: ``total_mrr`` as known
    then, ``restated_mrr`` its change from the month before (null at first), and
    ``complete_share`` its part of what is known at last (null if that is 0).
    """
    loaded = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.unix_micros("loaded_at") / F.lit(86_400_000_000)).cast("int"))
    last = e.agg(F.max(loaded).alias("day")).select(month_text("day")).scalar()
    known = F.greatest(month_text(loaded), shift_month("month", 1))
    news = e.distinct().groupBy("month", known.alias("as_of")).agg(F.sum("mrr").cast("long").alias("news"))
    # From here on, one row for two months.
    grid = news.select("month", shift_month("month", 1).alias("first"), last.alias("last")).distinct().where("first <= last")
    grid = grid.select("month", F.explode(calendar_months(F.col("first"), F.col("last"))).alias("as_of"))
    by_month = Window.partitionBy("month").orderBy("as_of")
    total = F.sum(F.coalesce("news", F.lit(0))).over(by_month).cast("long")
    totals = grid.join(news, on=["month", "as_of"], how="left").select("month", "as_of", total.alias("total_mrr"))
    final = F.last("total_mrr").over(by_month.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    return totals.select(
        "month",
        "as_of",
        "total_mrr",
        (F.col("total_mrr") - F.lag("total_mrr").over(by_month)).alias("restated_mrr"),
        ratio(F.col("total_mrr"), final).alias("complete_share"),
    ).orderBy("month", "as_of")
