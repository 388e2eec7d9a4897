"""Months in which MRR growth lastingly changed pace."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mrrkit.functions.months import calendar_months
from mrrkit.operators.revenue import FIRST_MONTH, LAST_MONTH

# What a further segment costs, in units of the noise times the log of the length.
PENALTY = 3.0


def best_segments(x: np.ndarray, penalty: float = PENALTY) -> list[int]:
    """Where the segments of ``x`` begin that lie closest to their means, when each one
    after the first has its price. The noise is judged by neighbouring values. Of equally
    good divisions, that with fewest segments, then with the earliest starts."""
    n = len(x)
    price = penalty * math.log(n) * float(np.mean(np.diff(x) ** 2)) / 2 if n > 1 else 0.0
    level = x - x.mean()
    sums, squares = (np.concatenate([[0.0], np.cumsum(v)]) for v in (level, level**2))
    equal = 1e-9 * (squares[-1] + price) + 1e-12
    best: list[tuple[float, list[int]]] = [(-price, [])]
    for end in range(1, n + 1):
        chosen = None
        for start in range(end):
            spread = squares[end] - squares[start] - (sums[end] - sums[start]) ** 2 / (end - start)
            cost, starts = best[start][0] + spread + price, [*best[start][1], start]
            closer = chosen is None or cost < chosen[0] - equal
            if closer or (cost <= chosen[0] + equal and (len(starts), starts) < (len(chosen[1]), chosen[1])):
                chosen = (cost, starts)
        best.append(chosen)
    return best[n][1]


def mrr_level_shifts(e: DataFrame, first_month: str = FIRST_MONTH, last_month: str = LAST_MONTH) -> DataFrame:
    """One row per plan, channel (null included) and ``month`` from which on their MRR
    grew at another pace: ``change_before`` and ``change_after`` are the mean monthly
    changes of the two stretches. Groups that grow evenly have no rows.

    A group reaches its task as one row with an MRR for every calendar month."""
    monthly = e.distinct().groupBy("plan", "channel", "month").agg(F.sum("mrr").alias("mrr"))
    series = monthly.groupBy("plan", "channel").agg(F.map_from_entries(F.collect_list(F.struct("month", "mrr"))).alias("by_month"))
    calendar = calendar_months(first_month, last_month)
    level = F.transform(calendar, lambda m: F.coalesce(F.try_element_at("by_month", m), F.lit(0)).cast("double"))
    rows = series.select("plan", "channel", calendar.alias("months"), level.alias("mrr"))

    def search(batches):
        for batch in batches:
            found = []
            for plan, channel, months, mrr in batch.itertuples(index=False):
                x = np.diff(mrr)
                starts = best_segments(x)
                means = [float(x[a:b].mean()) for a, b in zip(starts, [*starts[1:], len(x)])]
                found += [(plan, channel, months[s + 1], before, after) for s, before, after in zip(starts[1:], means, means[1:])]
            yield pd.DataFrame(found, columns=["plan", "channel", "month", "change_before", "change_after"])

    return rows.mapInPandas(search, "plan string, channel string, month string, change_before double, change_after double")
