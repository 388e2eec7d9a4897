"""The churn model: category codes, features, a stratified split, a
gradient-boosted tree classifier (MLlib), scoring and feature importances.

The default features include tenure and NPS, which depend on the outcome, so
the label leaks into them and the AUC does not measure forecasting power. They
are the defaults because that is the analysis this library reproduces; pass
other columns to change them.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mrrkit.functions.ranking import dense_codes
from mrrkit.functions.rounding import int_div
from mrrkit.functions.rules import display_label
from mrrkit.operators.customers import unique_customers
from mrrkit.storage import checkpoint_root

NUMERIC_FEATURES = ("mrr", "tenure_months", "seats", "nps_score")
CATEGORICAL_FEATURES = ("plan", "channel", "industry", "country")
FEATURES = NUMERIC_FEATURES + tuple(f"{c}_enc" for c in CATEGORICAL_FEATURES)
LABEL = "churned"
MISSING_TEXT = "nan"
TEST_FRACTION = 0.2
SEED = 42
TOP_FEATURES = 8

# Fewest and most training rows of a part.
PART_ROWS = (20_000, 1_000_000)

# Steps in which a feature's distribution is read to choose its bins.
QUANTILE_STEPS = 1000


@dataclass(frozen=True)
class GbtParams:
    """Gradient-boosted trees: 200 trees of depth 4, learning rate 0.05."""

    trees: int = 200
    max_depth: int = 4
    learning_rate: float = 0.05
    seed: int = SEED
    max_bins: int = 32


def category_codes(u: DataFrame, columns: Sequence[str] = CATEGORICAL_FEATURES) -> DataFrame:
    """``(column, value, code)`` for every distinct value of every column:
    its position among the column's values sorted by code point, from 0. A
    null counts as the text ``nan``. All columns are ranked in one pass."""
    pairs = F.array(
        *[F.struct(F.lit(c).alias("column"), F.coalesce(F.col(c), F.lit(MISSING_TEXT)).alias("value")) for c in columns]
    )
    # Rows repeat few combinations, so these are far fewer values to tell apart.
    values = u.select(*columns).distinct().select(F.inline(pairs)).distinct()
    return dense_codes(values, "value", "code", group_by=["column"])


def with_category_codes(
    u: DataFrame, columns: Sequence[str] = CATEGORICAL_FEATURES, fitted_on: DataFrame | None = None
) -> DataFrame:
    """Add ``<column>_enc`` codes (see :func:`category_codes`), fitted on ``u`` or on
    ``fitted_on``. Copies add no values, so that may be the table ``u`` was taken from;
    its copies are then not removed only to list its values.

    The code table is materialised once (a reliable checkpoint), and Spark
    broadcasts it while it is below its size threshold.
    """
    checkpoint_root(u.sparkSession)
    codes = category_codes(u if fitted_on is None else fitted_on, columns).checkpoint()
    out = u
    for column in columns:
        text_col = f"_{column}_text"
        table = codes.where(F.col("column") == column).select(
            F.col("value").alias(text_col), F.col("code").alias(f"{column}_enc")
        )
        out = out.withColumn(text_col, F.coalesce(F.col(column), F.lit(MISSING_TEXT)))
        out = out.join(table, on=text_col, how="left").drop(text_col)
    return out


def encode_categoricals(c: DataFrame, columns: Sequence[str] = CATEGORICAL_FEATURES) -> DataFrame:
    """One row per customer with the code of each categorical column."""
    coded = with_category_codes(unique_customers(c, *columns), columns, fitted_on=c)
    return coded.select("customer_id", *[f"{col}_enc" for col in columns])


def churn_features(c: DataFrame) -> DataFrame:
    """The feature table: four numeric columns, four codes and the label."""
    coded = with_category_codes(unique_customers(c, *NUMERIC_FEATURES, *CATEGORICAL_FEATURES, LABEL), fitted_on=c)
    return coded.select("customer_id", *FEATURES, LABEL)


# Equal ranges of the hash, as a power of two, over which a split counts rows.
HASH_RANGE_BITS = 16


def _class_quotas(labels: DataFrame, label: str, test_fraction: float) -> DataFrame:
    """Test places per class: floor of the class's share of ceil(f x n), then
    the leftover places one each to the largest fractional parts. All in
    integers, over one row per class."""
    counts = labels.groupBy(label).agg(F.count(F.lit(1)).alias("_nc"))
    everyone = Window.partitionBy()
    n = F.sum("_nc").over(everyone)
    test_size = F.ceil(F.lit(test_fraction) * n)
    staged = counts.select(label, "_nc", n.alias("_n"), test_size.alias("_t"))
    staged = staged.select(
        "*",
        int_div(F.col("_t") * F.col("_nc"), F.col("_n")).alias("_base"),
        F.pmod(F.col("_t") * F.col("_nc"), F.col("_n")).alias("_rem"),
    )
    leftover = F.first("_t").over(everyone) - F.sum("_base").over(everyone)
    order = F.row_number().over(Window.orderBy(F.col("_rem").desc(), F.col(label)))
    return staged.select(
        label,
        (F.col("_base") + F.when((F.col("_rem") > 0) & (order <= leftover), 1).otherwise(0)).alias("_quota"),
    )


def stratified_split(
    df: DataFrame,
    label: str = LABEL,
    key: str = "customer_id",
    test_fraction: float = TEST_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Mark ``is_test`` on a repeatable split that keeps each class's share.

    The test set has ceil(f x n) rows, shared between classes as above. Within
    a class, rows are ordered by a seeded hash of ``key`` and the first quota
    rows are test rows, so the split depends only on the seed and the keys, not
    on partitioning.

    Hashes are uniform, so counts over equal ranges of them show in which range
    a class's last test row lies; only that range is put in order. The rows
    themselves are compared with that last row and never shuffled by class.
    """
    def placed(rows: DataFrame) -> DataFrame:
        hashed = rows.withColumn("_h", F.xxhash64(F.lit(seed), F.col(key)))
        return hashed.withColumn("_range", F.shiftright("_h", 64 - HASH_RANGE_BITS))

    rows = placed(df.select(label, key))
    earlier = Window.partitionBy(label).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    counts = rows.groupBy(label, "_range").agg(F.count(F.lit(1)).alias("_n"))
    counts = counts.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    quotas = _class_quotas(df.select(label), label, test_fraction)
    # One row per class from here on.
    last_range = counts.join(quotas, label).where("_before < _quota and _quota <= _before + _n")
    turn = F.row_number().over(Window.partitionBy(label).orderBy("_h", key))
    last_rows = (
        rows.join(F.broadcast(last_range.select(label, "_range", "_before", "_quota")), [label, "_range"])
        .withColumn("_turn", turn)
        .where("_before + _turn = _quota")
        .select(label, F.struct("_h", key).alias("_last"))
    )
    is_test = F.coalesce(F.struct("_h", key) <= F.col("_last"), F.lit(False))
    marked = placed(df).join(F.broadcast(last_rows), on=label, how="left").withColumn("is_test", is_test)
    return marked.select(label, *[c for c in df.columns if c != label], "is_test")


def model_input(features: DataFrame, feature_cols: Sequence[str] = FEATURES) -> DataFrame:
    """Assemble the feature vector. A missing NPS is scored as 0, neutral."""
    filled = features.withColumn("nps_score", F.coalesce(F.col("nps_score"), F.lit(0)))
    assembler = VectorAssembler(inputCols=list(feature_cols), outputCol="features")
    return assembler.transform(filled).withColumn("label", F.col(LABEL).cast("double"))


def bin_values(quantiles: Sequence[float], bins: int) -> np.ndarray:
    """At most ``bins`` values that stand for a feature: all that occur if they are
    few enough, else evenly many rows apart. A frequent value takes one bin only."""
    values, counts = np.unique(np.asarray(quantiles, dtype=float), return_counts=True)
    if len(values) <= bins:
        return values
    shares = counts.astype(float)
    for _ in range(bins):
        shares = np.minimum(shares, shares.sum() / bins)
    reached = np.cumsum(shares)
    steps = (np.arange(bins) + 0.5) * reached[-1] / bins
    return values[np.unique(np.searchsorted(reached, steps))]


def _nearest(column: Column, values: np.ndarray) -> Column:
    borders = (values[1:] + values[:-1]) / 2

    @F.pandas_udf("double")
    def nearest(x: pd.Series) -> pd.Series:
        return pd.Series(values[np.searchsorted(borders, x)])

    return nearest(column)


def grouped_examples(train: DataFrame, bins: int) -> DataFrame:
    """``train`` with one row for all examples that trees can't tell apart, and their
    number as ``weight``.

    Trees see a feature only as one of ``bins`` bins. Each feature takes the nearest of
    its :func:`bin_values`; trees split halfway between two such values, so they also
    treat other values as the nearest one. Bigger tables add weight more than rows."""
    array = vector_to_array("features")
    names = [f"_{i}" for i in range(train.select(F.size(array)).first()[0])]
    rows = train.select("label", array.alias("_all")).select("label", *[F.col("_all")[i].alias(c) for i, c in enumerate(names)])
    steps = [i / QUANTILE_STEPS for i in range(QUANTILE_STEPS + 1)]
    quantiles = rows.agg(*[F.percentile_approx(c, steps).alias(c) for c in names]).first()
    binned = rows.select("label", *[_nearest(F.col(c), bin_values(quantiles[c], bins)).alias(c) for c in names])
    groups = binned.groupBy("label", *names).agg(F.count(F.lit(1)).cast("double").alias("weight"))
    return VectorAssembler(inputCols=names, outputCol="features").transform(groups).select("features", "label", "weight")


def spread_rows(train: DataFrame) -> DataFrame:
    """``train`` in equal parts, as many for every core.

    Boosting passes over all rows several times a tree, and a pass lasts as long as
    its busiest core. Stored tables are small, so they come in few and uneven parts."""
    rows, cores = train.count(), train.sparkSession.sparkContext.defaultParallelism
    if rows <= PART_ROWS[0]:
        return train.coalesce(1)
    rounds = -(-rows // (cores * PART_ROWS[1]))
    return train.repartition(min(cores * rounds, -(-rows // PART_ROWS[0])))


def fit_churn_model(train: DataFrame, params: GbtParams = GbtParams()) -> GBTClassificationModel:
    """Train the gradient-boosted classifier on assembled training rows, equal ones
    taken together (see :func:`grouped_examples`)."""
    gbt = GBTClassifier(
        featuresCol="features",
        labelCol="label",
        weightCol="weight",
        maxIter=params.trees,
        maxDepth=params.max_depth,
        stepSize=params.learning_rate,
        seed=params.seed,
        maxBins=params.max_bins,
        cacheNodeIds=False,
        checkpointInterval=10,
    )
    examples = grouped_examples(train, params.max_bins).persist()
    try:
        return gbt.fit(spread_rows(examples))
    finally:
        examples.unpersist()


def score_churn(model: GBTClassificationModel, rows: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Add ``churn_probability`` (class 1) and ``prediction`` (above threshold)."""
    scored = model.transform(rows)
    probability = vector_to_array(F.col("probability")).getItem(1)
    return scored.withColumn("churn_probability", probability).withColumn(
        "prediction", (F.col("churn_probability") > threshold).cast("int")
    )


def feature_importances(
    spark: SparkSession, model: GBTClassificationModel, feature_cols: Sequence[str] = FEATURES
) -> DataFrame:
    """Impurity-based importance per feature; they sum to 1."""
    values = model.featureImportances.toArray().tolist()
    return spark.createDataFrame(
        [(name, float(v)) for name, v in zip(feature_cols, values)], "feature string, importance double"
    )


def top_features(importances: DataFrame, k: int = TOP_FEATURES) -> DataFrame:
    """The ``k`` largest importances, ascending, with display labels; every
    row equal to the largest is flagged ``is_top``."""
    top = importances.orderBy(F.col("importance").desc(), F.col("feature")).limit(k)
    largest = F.max("importance").over(Window.partitionBy())
    return top.select(
        "feature",
        display_label(F.col("feature")).alias("label"),
        "importance",
        (F.col("importance") == largest).alias("is_top"),
    ).orderBy(F.col("importance").asc(), F.col("feature"))
