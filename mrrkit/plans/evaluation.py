"""Jobs that evaluate given churn scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mrrkit.operators import evaluation
from mrrkit.plans.inputs import Inputs
from mrrkit.storage import new_version, source_tag, table_path


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.roc_auc(Inputs(spark, data_dir).churn_scores)


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.roc_curve(Inputs(spark, data_dir).churn_scores)


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.classification_report(Inputs(spark, data_dir).churn_scores)


def score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.score_histogram(Inputs(spark, data_dir).churn_scores)


def top_risk_customers(spark: SparkSession, data_dir: str, k: int = evaluation.TOP_RISK) -> DataFrame:
    t = Inputs(spark, data_dir)
    return evaluation.top_risk_customers(t.customers, t.churn_scores, k)


def calibrated_scores(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Every score beside the share of such customers who really churn.

    Stores the fitted function for later scores and, as a table, the calibration error
    before and after. That error is measured on a fifth of the customers with a
    function fitted to the others."""
    scores = Inputs(spark, data_dir).churn_scores
    path = new_version(table_path(spark, f"score_calibration_{source_tag(data_dir)}", output_dir))
    fitted = evaluation.fit_calibration(scores)
    fitted.save(f"{path}/model")

    held_out = F.pmod(F.xxhash64("customer_id"), F.lit(5)) == 0
    tested = evaluation.calibrate(evaluation.fit_calibration(scores.where(~held_out)), scores.where(held_out))
    before, after = (evaluation.calibration_error(tested, c).scalar() for c in ("churn_probability", "calibrated_probability"))
    tested.agg(F.count(F.lit(1)).alias("customers")).select("customers", before.alias("error_before"), after.alias("error_after")).write.parquet(f"{path}/report")
    return evaluation.calibrate(fitted, scores).select("customer_id", "churn_probability", "calibrated_probability")
