"""The churn forecast: who, of those paying in the ledger's last month, will pay
nothing in the month after."""

from __future__ import annotations

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mrrkit.functions.months import shift_month
from mrrkit.operators import evaluation, forecast, model
from mrrkit.plans.inputs import Inputs
from mrrkit.plans.model import stored_model
from mrrkit.storage import data_version, finished_version, new_version, next_version, source_tag, table_path


def _ledger_version(spark: SparkSession, data_dir: str) -> str:
    return data_version(spark, f"{data_dir.rstrip('/')}/mrr_events.parquet")


def forecast_examples(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """The examples of the present ledger with ``part``: ``train``, ``test`` for the
    last months with a known outcome, and ``now`` for the month to forecast from.
    Stored once for each state of the ledger."""
    root = table_path(spark, f"churn_forecast_examples_{_ledger_version(spark, data_dir)}", output_dir)
    path = finished_version(spark, root)
    if path is None:
        path = new_version(root)
        events = Inputs(spark, data_dir).mrr_events
        last = events.agg(F.max("month").alias("last")).select(shift_month("last", -forecast.TEST_MONTHS)).scalar()
        part = F.when(F.col("lost").isNull(), "now").when(F.col("month") >= last, "test").otherwise("train")
        forecast.forecast_examples(events).withColumn("part", part).write.parquet(path)
    return spark.read.parquet(path)


def forecast_report(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame | None:
    """The latest test of the forecast for the tables in ``data_dir``, if there is one."""
    path = finished_version(spark, table_path(spark, f"churn_forecast_test_{source_tag(data_dir)}", output_dir), newest=True)
    return spark.read.parquet(path) if path else None


def churn_forecast_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, params: model.GbtParams = model.GbtParams()
) -> DataFrame:
    """Chance of each customer paying in the last month to pay nothing in the next.

    The model is fitted once for each state of the ledger, and stored. It learns from
    all months but the last four, is tested on the three before the last, and a table
    with its AUC there and the numbers of examples is stored with every run. In a
    ledger of fewer than five months there is nothing to learn from, and the chances
    are null."""
    examples = forecast_examples(spark, data_dir, output_dir)
    now = examples.where("part = 'now'")
    counts = examples.where("part <> 'now'").groupBy().agg(
        *[F.count_if(F.expr(f"part = '{part}'{also}")).alias(name) for name, part, also in (
            ("train_examples", "train", ""), ("train_lost", "train", " and lost = 1"),
            ("test_examples", "test", ""), ("test_lost", "test", " and lost = 1"),
        )]
    )
    if not counts.first()["train_examples"]:
        return now.select("customer_id", F.col("mrr").cast("long").alias("mrr"), F.lit(None).cast("double").alias("churn_probability"))
    tag = source_tag(_ledger_version(spark, data_dir), repr(sorted(asdict(params).items())))
    train = lambda: forecast.forecast_input(examples.where("part = 'train'"))
    fitted = stored_model(spark, table_path(spark, f"churn_forecast_model_{tag}", output_dir), train, params)

    tested = model.score_churn(fitted, forecast.forecast_input(examples.where("part = 'test'")))
    auc = evaluation.roc_auc(tested, label="lost").scalar()
    report = next_version(spark, table_path(spark, f"churn_forecast_test_{source_tag(data_dir)}", output_dir))
    counts.select(auc.alias("test_auc"), "*").write.parquet(report)
    scored = model.score_churn(fitted, forecast.forecast_input(now))
    return scored.select("customer_id", F.col("mrr").cast("long").alias("mrr"), "churn_probability")
