"""The whole analysis in one run: the table behind every chart and printed figure.

All tables of a run lie in one new folder, and the list of them is written last.
Readers take the newest folder with such a list, so the tables change together, and
a run that fails leaves those of the run before in place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mrrkit.operators import cohorts, customers, evaluation, model, revenue, segments, summary
from mrrkit.plans.inputs import Inputs
from mrrkit.plans.model import load_or_fit, split_features
from mrrkit.storage import finished_version, next_version, source_tag, table_path

LIST = "tables"


def _location(spark: SparkSession, data_dir: str, output_dir: str | None) -> str:
    return table_path(spark, f"full_analysis_{source_tag(data_dir)}", output_dir)


def analysis_table(spark: SparkSession, data_dir: str, name: str, output_dir: str | None = None) -> DataFrame:
    """Table ``name`` of the newest finished run over the tables in ``data_dir``."""
    path = finished_version(spark, _location(spark, data_dir, output_dir), f"{LIST}/_SUCCESS", newest=True)
    if path is None:
        raise LookupError(f"no finished analysis of {data_dir}")
    return spark.read.parquet(f"{path}/{name}")


def full_analysis_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, params: model.GbtParams = model.GbtParams()
) -> DataFrame:
    """Write all fourteen tables and return their names and numbers of rows.

    One fitted model scores the held-out customers; the report, curve, histogram,
    importances and the summary's AUC all come from it."""
    t = Inputs(spark, data_dir)
    path = next_version(spark, _location(spark, data_dir, output_dir))

    def written(name: str, df: DataFrame) -> DataFrame:
        df.write.parquet(f"{path}/{name}")
        return spark.read.schema(df.schema).parquet(f"{path}/{name}")

    fitted = load_or_fit(spark, data_dir, params, output_dir)
    test = model.model_input(split_features(spark, data_dir, output_dir).where("is_test"))
    scores = written("test_scores", model.score_churn(fitted, test).select("customer_id", "churned", "prediction", "churn_probability"))
    totals = written("movement_totals", revenue.movement_totals(t.mrr_events))
    results = {
        "dataset_profile": summary.dataset_profile(t.customers, t.mrr_events),
        "mrr_trend": revenue.mrr_trend(totals),
        "peak_mrr_month": revenue.peak_mrr_month(totals),
        "mrr_composition": revenue.mrr_composition(totals),
        "plan_stats": customers.plan_stats(t.customers),
        "cohort_matrix": cohorts.cohort_matrix(t.customers),
        "channel_flags": customers.channel_flags(t.customers),
        "segment_distribution": segments.segment_distribution(t.customers),
        "segment_mrr": segments.segment_mrr(t.customers),
        "classification_report": evaluation.classification_report(scores),
        "roc_curve": evaluation.roc_curve(scores),
        "top_features": model.top_features(model.feature_importances(spark, fitted)),
        "score_histogram": evaluation.score_histogram(scores),
        "executive_summary": summary.executive_summary(t.customers, scores),
    }
    rows = [(name, written(name, df).count()) for name, df in results.items()]
    return written(LIST, spark.createDataFrame(rows, "table_name string, row_count long").coalesce(1))
