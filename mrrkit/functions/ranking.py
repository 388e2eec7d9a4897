"""Exact running totals and ranks over a global order, without a global window.

A window with an ORDER BY but no PARTITION BY runs in a single task. Here the
order key is cut into ranges at approximate quantiles, so each range holds about
the same number of rows; each range is totalled, the range totals are turned
into offsets (a window over at most ``buckets`` rows per group), and the running
total inside each range is a window partitioned by range. The result is exact:
quantiles only decide where ranges start, and rows with equal keys always share
a range.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKETS = 64
QUANTILE_ACCURACY = 10_000


def utf8_prefix_key(text: Column, width: int = 7) -> Column:
    """A long that never decreases as ``text`` increases in code-point order.

    It is the first ``width`` bytes of the UTF-8 text read as a big-endian
    number; UTF-8 byte order equals code-point order. Texts sharing the prefix
    get the same key and are told apart by a finer ORDER BY.
    """
    hex_prefix = F.hex(F.substring(F.encode(text, "UTF-8"), 1, width))
    return F.conv(F.rpad(hex_prefix, 2 * width, "0"), 16, 10).cast("long")


def running_totals(
    df: DataFrame,
    key: str,
    sums: Sequence[str],
    order_by: Sequence[str | Column] | None = None,
    group_by: Sequence[str] = (),
    inclusive: bool = True,
    buckets: int = DEFAULT_BUCKETS,
    prefix: str = "cum_",
) -> DataFrame:
    """Add ``prefix + s`` for each column ``s`` in ``sums``: the total of ``s``
    over rows of the same ``group_by`` group that come before this row (and the
    row itself when ``inclusive``) in ascending ``order_by`` order.

    ``key`` is a numeric column that never decreases along ``order_by`` (by
    default ``order_by`` is ``[key]``). ``order_by`` must not tie within a
    group: aggregate to one row per key, or add a unique tie-breaker.
    """
    group_cols = list(group_by)
    order_cols = list(order_by) if order_by is not None else [key]
    fractions = [i / buckets for i in range(1, buckets)]

    bounds = df.groupBy(*group_cols).agg(
        F.percentile_approx(F.col(key), fractions, QUANTILE_ACCURACY).alias("_bounds")
    )
    if group_cols:
        staged = df.join(bounds, on=group_cols, how="inner")
    else:
        staged = df.withColumn("_bounds", bounds.scalar())
    staged = staged.withColumn(
        "_bucket", F.size(F.filter(F.col("_bounds"), lambda b: b < F.col(key)))
    ).drop("_bounds")

    # Offsets: totals of every earlier range of the group (at most `buckets` rows).
    bucket_keys = [*group_cols, "_bucket"]
    bucket_totals = staged.groupBy(*bucket_keys).agg(*[F.sum(s).alias(f"_bt_{s}") for s in sums])
    earlier = Window.partitionBy(*group_cols).orderBy("_bucket").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = bucket_totals.select(
        *bucket_keys,
        *[F.coalesce(F.sum(f"_bt_{s}").over(earlier), F.lit(0)).alias(f"_off_{s}") for s in sums],
    )

    last = Window.currentRow if inclusive else -1
    within = Window.partitionBy(*bucket_keys).orderBy(*order_cols).rowsBetween(
        Window.unboundedPreceding, last
    )
    result = staged.join(offsets, on=bucket_keys, how="inner")
    for s in sums:
        result = result.withColumn(
            f"{prefix}{s}", F.col(f"_off_{s}") + F.coalesce(F.sum(s).over(within), F.lit(0))
        )
    return result.drop("_bucket", *[f"_off_{s}" for s in sums])


def dense_codes(
    values: DataFrame,
    value_col: str,
    code_col: str,
    group_by: Sequence[str] = (),
    buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """Number the distinct texts of ``value_col`` from 0 in code-point order,
    separately within each ``group_by`` group.

    Returns one row per distinct value (and group) with its code. Scales with
    the number of distinct values: no task or the driver ever holds them all.
    """
    group_cols = list(group_by)
    distinct_values = (
        values.select(*group_cols, value_col)
        .distinct()
        .withColumn("_key", utf8_prefix_key(F.col(value_col)))
        .withColumn("_one", F.lit(1).cast("long"))
    )
    ranked = running_totals(
        distinct_values,
        key="_key",
        sums=["_one"],
        order_by=["_key", value_col],
        group_by=group_cols,
        inclusive=False,
        buckets=buckets,
    )
    return ranked.select(*group_cols, value_col, F.col("cum__one").cast("int").alias(code_col))
