"""Churn-model jobs. The model is fitted once per state of the customer table and
parameter set, saved under the warehouse folder, and loaded by every later job that
scores or inspects it."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import asdict

from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mrrkit.operators import evaluation, model
from mrrkit.operators.customers import unique_customers
from mrrkit.plans.inputs import Inputs
from mrrkit.storage import checkpoint_root, data_version, finished_version, new_version, source_tag, table_path

_loaded: dict[str, GBTClassificationModel] = {}


def _customers_version(spark: SparkSession, data_dir: str) -> str:
    return data_version(spark, f"{data_dir.rstrip('/')}/customers.parquet")


def split_features(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Features of every customer with the stratified ``is_test`` flag.

    Stored once for each state of the customer table, so the fit and every later
    scoring job read the same rows without recomputing them."""
    root = table_path(spark, f"churn_features_split_{_customers_version(spark, data_dir)}", output_dir)
    path = finished_version(spark, root)
    if path is None:
        path = new_version(root)
        # The split counts and orders the customers before it marks them.
        features = model.churn_features(Inputs(spark, data_dir).customers).persist()
        try:
            model.stratified_split(features).write.parquet(path)
        finally:
            features.unpersist()
    return spark.read.parquet(path)


def stored_model(
    spark: SparkSession, root: str, train: Callable[[], DataFrame], params: model.GbtParams
) -> GBTClassificationModel:
    """The model kept under ``root``; the first call fits it to ``train()`` and saves it."""
    if root in _loaded:
        return _loaded[root]
    # A model's trees are written last.
    path = finished_version(spark, root, "data/_SUCCESS")
    if path is not None:
        fitted = GBTClassificationModel.load(path)
    else:
        checkpoint_root(spark)  # boosting checkpoints its running predictions there
        fitted = model.fit_churn_model(train(), params)
        fitted.save(new_version(root))
    _loaded[root] = fitted
    return fitted


def load_or_fit(
    spark: SparkSession,
    data_dir: str,
    params: model.GbtParams = model.GbtParams(),
    output_dir: str | None = None,
) -> GBTClassificationModel:
    """The stored model for the present customer table and these parameters,
    fitted on the training split and saved first if there is none."""
    tag = source_tag(_customers_version(spark, data_dir), repr(sorted(asdict(params).items())))
    root = table_path(spark, f"churn_model_{tag}", output_dir)
    return stored_model(
        spark, root, lambda: model.model_input(split_features(spark, data_dir, output_dir).where(~F.col("is_test"))), params
    )


def encode_categoricals(spark: SparkSession, data_dir: str) -> DataFrame:
    return model.encode_categoricals(Inputs(spark, data_dir).customers)


def churn_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return model.churn_features(Inputs(spark, data_dir).customers)


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    customers = unique_customers(Inputs(spark, data_dir).customers, "churned")
    return model.stratified_split(customers)


def fit_churn_model(spark: SparkSession, data_dir: str, params: model.GbtParams = model.GbtParams()) -> DataFrame:
    """Fit (or load) the model and describe it: its settings, the training
    rows and the AUC on its own training rows."""
    fitted = load_or_fit(spark, data_dir, params)
    train = model.model_input(split_features(spark, data_dir).where(~F.col("is_test")))
    scored = model.score_churn(fitted, train)
    auc = evaluation.roc_auc(scored).scalar()
    return scored.agg(F.count(F.lit(1)).alias("train_rows")).select(
        F.lit(params.trees).cast("int").alias("trees"),
        F.lit(params.max_depth).cast("int").alias("max_depth"),
        F.lit(params.learning_rate).cast("double").alias("learning_rate"),
        "train_rows",
        auc.alias("train_auc"),
    )


def score_churn(spark: SparkSession, data_dir: str, params: model.GbtParams = model.GbtParams()) -> DataFrame:
    """Held-out customers scored by the stored model."""
    fitted = load_or_fit(spark, data_dir, params)
    test = model.model_input(split_features(spark, data_dir).where(F.col("is_test")))
    return model.score_churn(fitted, test).select("customer_id", "churned", "prediction", "churn_probability")


def feature_importances(spark: SparkSession, data_dir: str, params: model.GbtParams = model.GbtParams()) -> DataFrame:
    return model.feature_importances(spark, load_or_fit(spark, data_dir, params))


def top_features(spark: SparkSession, data_dir: str, params: model.GbtParams = model.GbtParams()) -> DataFrame:
    return model.top_features(feature_importances(spark, data_dir, params))


def churn_model_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, params: model.GbtParams = model.GbtParams()
) -> DataFrame:
    """Encode, split, fit (once), score the test customers, store the scores
    as a table and evaluate them in one row."""
    fitted = load_or_fit(spark, data_dir, params, output_dir)
    rows = split_features(spark, data_dir, output_dir)
    test = model.model_input(rows.where(F.col("is_test")))
    scored = model.score_churn(fitted, test).select("customer_id", "churned", "prediction", "churn_probability")
    path = new_version(table_path(spark, f"churn_test_scores_{source_tag(data_dir)}", output_dir))
    scored.write.parquet(path)
    stored = spark.read.parquet(path)
    auc = evaluation.roc_auc(stored).scalar()
    train_rows = rows.where(~F.col("is_test")).agg(F.count(F.lit(1))).scalar()
    return stored.agg(
        F.count(F.lit(1)).alias("test_rows"),
        F.count_if(F.col("churned") == 1).alias("test_churned"),
        F.avg((F.col("prediction") == F.col("churned")).cast("double")).alias("accuracy"),
    ).select(train_rows.alias("train_rows"), "test_rows", "test_churned", auc.alias("auc"), "accuracy")


def model_risk_ranking(
    spark: SparkSession,
    data_dir: str,
    k: int = evaluation.TOP_RISK,
    output_dir: str | None = None,
    params: model.GbtParams = model.GbtParams(),
) -> DataFrame:
    """Score every active customer with the stored model, keep the ``k`` most
    at risk, store the ranked list as a table and return it."""
    fitted = load_or_fit(spark, data_dir, params, output_dir)
    t = Inputs(spark, data_dir)
    active = split_features(spark, data_dir, output_dir).where(F.col("churned") == 0)
    scored = model.score_churn(fitted, model.model_input(active)).select("customer_id", "churn_probability")
    details = unique_customers(t.customers, "plan", "mrr")
    ranked = evaluation.rank_top(scored.join(details, on="customer_id", how="inner"), "churn_probability", k)
    ranked = ranked.select("rank", "customer_id", "plan", "mrr", "churn_probability")
    path = new_version(table_path(spark, f"churn_risk_ranking_{source_tag(data_dir)}", output_dir))
    ranked.write.parquet(path)
    return spark.read.parquet(path).orderBy("rank")
