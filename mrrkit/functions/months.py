"""Calendar-month helpers. Ledger months are ``yyyy-MM`` text, whose text
order is time order; arithmetic goes through the first day of the month."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONTH_FORMAT = "yyyy-MM"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def month_text(date_col: Column | str) -> Column:
    """A date as its ``yyyy-MM`` month."""
    return F.date_format(_col(date_col), MONTH_FORMAT)


def month_start(month_col: Column | str) -> Column:
    """``yyyy-MM`` text as the first day of that month."""
    return F.to_date(_col(month_col), MONTH_FORMAT)


def shift_month(month_col: Column | str, months: int) -> Column:
    """``yyyy-MM`` text moved by a number of calendar months."""
    return month_text(F.add_months(month_start(month_col), months))


def month_end_epoch_seconds(month_col: Column | str) -> Column:
    """Seconds since the epoch of midnight UTC at the start of the next month,
    independent of the session time zone."""
    return F.unix_date(F.add_months(month_start(month_col), 1)).cast("long") * F.lit(86400)


def calendar_months(start_month: str, end_month: str) -> Column:
    """Array of ``yyyy-MM`` texts from ``start_month`` to ``end_month``."""
    start = F.to_date(F.lit(start_month), MONTH_FORMAT)
    end = F.to_date(F.lit(end_month), MONTH_FORMAT)
    return F.transform(
        F.sequence(start, end, F.expr("interval 1 month")), lambda d: F.date_format(d, MONTH_FORMAT)
    )
