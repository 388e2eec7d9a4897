"""Exact ratios and half-up rounding.

Rounding a double quotient can land on the wrong side of a tie (201/200 to two
places is 1.005 exactly, but not as a double). For integer numerators and
denominators these expressions round n/m half away from zero in integer
arithmetic and only then turn the result into a double.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def int_div(numerator: Column, denominator: Column) -> Column:
    """Integer division truncating toward zero (SQL ``div``), exact on longs."""
    return F.call_function("div", numerator.cast("long"), denominator.cast("long"))


def round_ratio(numerator: Column, denominator: Column, places: int) -> Column:
    """n/m rounded half up (away from zero) to ``places`` decimals, as double.

    Both arguments must be integral. Null when m is 0 or either side is null.
    """
    scale = 10**places
    # As decimals, since twice a large sum times the scale can exceed a long.
    n = numerator.cast("decimal(38,0)")
    m = denominator.cast("decimal(38,0)")
    sign = F.signum(n) * F.signum(m)
    magnitude = F.call_function("div", F.lit(2) * F.abs(n) * F.lit(scale) + F.abs(m), F.lit(2) * F.abs(m))
    return F.when(m != 0, (sign * magnitude).cast("double") / F.lit(float(scale)))


def ratio(numerator: Column, denominator: Column) -> Column:
    """Unrounded n/m as double, null on a zero or null divisor."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))
