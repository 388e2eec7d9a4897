"""What plan and channel have to do with how long customers stay."""

from __future__ import annotations

from functools import reduce
from operator import and_, or_

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import AFTSurvivalRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mrrkit.operators.customers import unique_customers


def tenure_regression(c: DataFrame, base: dict[str, str] | None = None) -> DataFrame:
    """How many times as long customers of each plan and channel stay as those of the
    ``base`` plan and channel, all else being equal.

    A Weibull model of tenure (accelerated failure time, maximum likelihood) in which
    active customers count as still running. Customers with a tenure below one are left
    out; a null channel is one of its own. A group without churned customers has no
    finite estimate: its ratio is null and it has no part in the fit. So are all
    ratios of a factor whose base has none.
    """
    base = base or {"plan": "Starter", "channel": "Organic"}
    people = unique_customers(c, *base, "tenure_months", "churned").where("tenure_months >= 1")
    pairs = F.array(*[F.struct(F.lit(f).alias("factor"), F.col(f).alias("value")) for f in base])
    groups = people.select("churned", F.inline(pairs)).groupBy("factor", "value").agg(
        F.count(F.lit(1)).alias("customers"), F.count_if(F.col("churned") == 1).alias("churned_customers")
    )
    found = groups.orderBy("factor", "value").collect()  # one row for each plan and channel
    fitted = [(r.factor, r.value) for r in found if r.churned_customers]
    others = [(f, v) for f, v in fitted if v != base[f]]
    ratios = {(f, v): 1.0 for f, v in base.items() if (f, v) in fitted}
    if others:
        in_fit = reduce(and_, (reduce(or_, (F.col(f).eqNullSafe(F.lit(v)) for g, v in fitted if g == f), F.lit(False)) for f in base))
        indicators = F.array(*[F.col(f).eqNullSafe(F.lit(v)).cast("double") for f, v in others])
        rows = people.where(in_fit).select(array_to_vector(indicators).alias("features"), F.col("tenure_months").cast("double").alias("label"), F.col("churned").cast("double").alias("censor"))
        model = AFTSurvivalRegression(maxIter=500, tol=1e-9).fit(rows)
        ratios |= {group: float(np.exp(b)) for group, b in zip(others, model.coefficients.toArray()) if (group[0], base[group[0]]) in fitted}
    return c.sparkSession.createDataFrame(
        [(*r, ratios.get((r.factor, r.value))) for r in found], "factor string, value string, customers long, churned_customers long, time_ratio double"
    )
