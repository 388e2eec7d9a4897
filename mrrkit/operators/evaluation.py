"""Evaluating churn scores: ROC AUC, ROC curve, classification report,
score histograms and the riskiest active customers.

``scored`` is any DataFrame with a 0/1 label column and a probability column,
so these work for the model's held-out scores and for scores produced
elsewhere. Exact AUC and ROC need running counts over the score order; those
come from :func:`mrrkit.functions.ranking.running_totals`, which never puts the
whole score distribution through one task.
"""

from __future__ import annotations

from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mrrkit.functions.ranking import running_totals
from mrrkit.functions.rounding import ratio
from mrrkit.operators.customers import unique_customers

HISTOGRAM_BINS = 30
TOP_RISK = 100


def _score_counts(scored: DataFrame, label: str, score: str) -> DataFrame:
    """Positives and negatives per distinct score."""
    return scored.groupBy(F.col(score).alias("score")).agg(
        F.count_if(F.col(label) == 1).cast("long").alias("pos"),
        F.count_if(F.col(label) == 0).cast("long").alias("neg"),
    )


def roc_auc(scored: DataFrame, label: str = "churned", score: str = "churn_probability") -> DataFrame:
    """Exact area under the ROC curve; tied scores count a half.

    AUC = sum over scores s of pos(s) x (negatives below s + neg(s) / 2),
    divided by positives x negatives. Null when a class is absent.
    """
    counts = running_totals(_score_counts(scored, label, score), key="score", sums=["neg"], inclusive=False)
    return counts.agg(
        (
            F.sum(F.col("pos") * (F.col("cum_neg") + F.col("neg") / F.lit(2.0)))
            / F.nullif(F.sum("pos").cast("double") * F.sum("neg").cast("double"), F.lit(0.0))
        ).alias("auc")
    )


def roc_curve(scored: DataFrame, label: str = "churned", score: str = "churn_probability") -> DataFrame:
    """ROC points, one per distinct score t: the rates of negatives and
    positives scoring at least t, after an origin row with a null threshold.

    Collinear points are kept (they draw the same curve). A rate with no rows
    of its class is null. Ordered by threshold, highest first.
    """
    counts = _score_counts(scored, label, score)
    with_cum = running_totals(counts, key="score", sums=["pos", "neg"], inclusive=False)
    totals = counts.agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    P = totals.select("P").scalar()
    N = totals.select("N").scalar()
    points = with_cum.select(
        F.col("score").alias("threshold"),
        ratio(N - F.col("cum_neg"), N).alias("fpr"),
        ratio(P - F.col("cum_pos"), P).alias("tpr"),
    )
    origin = totals.select(
        F.lit(None).cast("double").alias("threshold"),
        F.when(F.col("N") > 0, F.lit(0.0)).alias("fpr"),
        F.when(F.col("P") > 0, F.lit(0.0)).alias("tpr"),
    )
    return origin.unionByName(points).orderBy(F.col("threshold").desc_nulls_first())


def classification_report(
    scored: DataFrame, label: str = "churned", prediction: str = "prediction"
) -> DataFrame:
    """Precision, recall, F1 and support per class, then accuracy, macro and
    support-weighted averages. An undefined ratio is 0.

    Works from the confusion counts, at most (classes x classes) rows."""
    cells = scored.groupBy(F.col(label).alias("t"), F.col(prediction).alias("p")).agg(
        F.count(F.lit(1)).alias("n")
    )
    per_class = (
        cells.select(
            F.explode(
                F.array(
                    F.struct(F.col("t").alias("cls"), F.col("n").alias("support"), F.lit(0).cast("long").alias("predicted"),
                             F.when(F.col("t") == F.col("p"), F.col("n")).otherwise(0).cast("long").alias("correct")),
                    F.struct(F.col("p").alias("cls"), F.lit(0).cast("long").alias("support"), F.col("n").alias("predicted"),
                             F.lit(0).cast("long").alias("correct")),
                )
            ).alias("x")
        )
        .select("x.*")
        .groupBy("cls")
        .agg(F.sum("support").alias("support"), F.sum("predicted").alias("predicted"), F.sum("correct").alias("correct"))
    )
    precision = F.coalesce(ratio(F.col("correct"), F.col("predicted")), F.lit(0.0))
    recall = F.coalesce(ratio(F.col("correct"), F.col("support")), F.lit(0.0))
    classes = per_class.select(
        F.col("cls").cast("string").alias("label"),
        precision.alias("precision"),
        recall.alias("recall"),
        "support",
        "correct",
    ).select(
        "label",
        "precision",
        "recall",
        F.coalesce(ratio(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall")), F.lit(0.0)).alias("f1"),
        F.col("support").cast("long").alias("support"),
        "correct",
    )
    total = F.sum("support")
    summary = classes.agg(
        F.sum("correct").alias("_correct"),
        total.alias("_total"),
        F.avg("precision").alias("_mp"),
        F.avg("recall").alias("_mr"),
        F.avg("f1").alias("_mf"),
        ratio(F.sum(F.col("precision") * F.col("support")), total).alias("_wp"),
        ratio(F.sum(F.col("recall") * F.col("support")), total).alias("_wr"),
        ratio(F.sum(F.col("f1") * F.col("support")), total).alias("_wf"),
    )
    rows = F.array(
        F.struct(F.lit("accuracy").alias("label"), F.lit(None).cast("double").alias("precision"),
                 F.lit(None).cast("double").alias("recall"),
                 F.coalesce(ratio(F.col("_correct"), F.col("_total")), F.lit(0.0)).alias("f1"),
                 F.col("_total").cast("long").alias("support"), F.lit(1).alias("_order")),
        F.struct(F.lit("macro avg").alias("label"), F.col("_mp").alias("precision"),
                 F.col("_mr").alias("recall"), F.col("_mf").alias("f1"),
                 F.col("_total").cast("long").alias("support"), F.lit(2).alias("_order")),
        F.struct(F.lit("weighted avg").alias("label"), F.col("_wp").alias("precision"),
                 F.col("_wr").alias("recall"), F.col("_wf").alias("f1"),
                 F.col("_total").cast("long").alias("support"), F.lit(3).alias("_order")),
    )
    averages = summary.select(F.inline(rows))
    body = classes.select("label", "precision", "recall", "f1", "support", F.lit(0).alias("_order"))
    return (
        body.unionByName(averages)
        .orderBy("_order", "label")
        .select("label", "precision", "recall", "f1", "support")
    )


def score_histogram(
    scored: DataFrame, label: str = "churned", score: str = "churn_probability", bins: int = HISTOGRAM_BINS
) -> DataFrame:
    """Density histogram of scores per true class over that class's own range.

    ``bins`` equal bins from the class's lowest to highest score (a zero range is
    widened by 0.5 each side); bin b covers [lower, upper), the last one closed.
    Empty bins are kept; densities of a class integrate to 1.
    """
    bounds = scored.groupBy(F.col(label).alias("label")).agg(
        F.min(score).alias("_lo0"), F.max(score).alias("_hi0"), F.count(F.lit(1)).alias("_rows")
    )
    same = F.col("_lo0") == F.col("_hi0")
    bounds = bounds.select(
        "label",
        "_rows",
        F.when(same, F.col("_lo0") - 0.5).otherwise(F.col("_lo0")).alias("_lo"),
        F.when(same, F.col("_hi0") + 0.5).otherwise(F.col("_hi0")).alias("_hi"),
    ).withColumn("_w", (F.col("_hi") - F.col("_lo")) / F.lit(float(bins)))

    def edge(b):
        return F.col("_lo") + b * F.col("_w")

    # One row per class (labels are 0/1), joined to every score row.
    x = F.col("_x")
    raw = F.least(F.floor((x - F.col("_lo")) / F.col("_w")).cast("int"), F.lit(bins - 1))
    located = scored.select(F.col(label).alias("label"), F.col(score).alias("_x")).join(
        F.broadcast(bounds), on="label", how="inner"
    ).withColumn("_b", F.greatest(raw, F.lit(0)))
    # Keep the bin consistent with the reported edges despite rounding.
    located = located.withColumn(
        "_b",
        F.when(x < edge(F.col("_b")), F.col("_b") - 1)
        .when((F.col("_b") < bins - 1) & (x >= edge(F.col("_b") + 1)), F.col("_b") + 1)
        .otherwise(F.col("_b")),
    )
    counts = located.groupBy("label", F.col("_b").alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    spine = bounds.select("*", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    joined = spine.join(counts, on=["label", "bin"], how="left")
    n = F.coalesce(F.col("n"), F.lit(0)).cast("long")
    return joined.select(
        F.col("label").cast("int").alias("label"),
        F.col("bin").cast("int").alias("bin"),
        edge(F.col("bin")).alias("lower"),
        F.when(F.col("bin") == bins - 1, F.col("_hi")).otherwise(edge(F.col("bin") + 1)).alias("upper"),
        n.alias("n"),
        (n / (F.col("_rows") * F.col("_w"))).alias("density"),
    ).orderBy("label", "bin")


def rank_top(df: DataFrame, score: str, k: int) -> DataFrame:
    """The ``k`` rows with the highest ``score`` (ties by ``customer_id``) with
    ``rank`` 1..k. A distributed top-k (each task keeps its best k), then a
    window over those k rows only."""
    top = df.orderBy(F.col(score).desc(), F.col("customer_id").asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col(score).desc(), F.col("customer_id").asc()))
    return top.select(rank.cast("int").alias("rank"), "*").orderBy("rank")


def top_risk_customers(
    c: DataFrame, scores: DataFrame, k: int = TOP_RISK, score: str = "churn_probability"
) -> DataFrame:
    """The ``k`` active customers with the highest given churn probability."""
    active = unique_customers(c, "churned", "plan", "mrr").where(F.col("churned") == 0).select("customer_id", "plan", "mrr")
    joined = scores.select("customer_id", score).join(active, on="customer_id", how="inner")
    return rank_top(joined, score, k).select("rank", "customer_id", "plan", "mrr", score)


def fit_calibration(scored: DataFrame, label: str = "churned", score: str = "churn_probability") -> IsotonicRegressionModel:
    """The function of the score that never falls and lies closest to the labels (least
    squares). It is fitted to one row per distinct score."""
    points = scored.groupBy(F.col(score).alias("score")).agg(F.avg(label).alias("rate"), F.count(F.lit(1)).cast("double").alias("n"))
    return IsotonicRegression(featuresCol="score", labelCol="rate", weightCol="n", predictionCol="calibrated_probability").fit(points)


def calibrate(model: IsotonicRegressionModel, scored: DataFrame, score: str = "churn_probability") -> DataFrame:
    """``scored`` with ``calibrated_probability``."""
    return model.setFeaturesCol(score).transform(scored)


def calibration_error(scored: DataFrame, score: str, label: str = "churned", bins: int = 10) -> DataFrame:
    """Mean distance between the average score and the share of label 1, over ``bins``
    equal ranges of the score weighted by their rows."""
    place = F.least(F.floor(F.col(score) * bins), F.lit(bins - 1))
    ranges = scored.groupBy(place.alias("bin")).agg(F.count(F.lit(1)).alias("n"), F.abs(F.avg(score) - F.avg(label)).alias("gap"))
    return ranges.agg((F.sum(F.col("n") * F.col("gap")) / F.sum("n")).alias("error"))
