"""Churn model: category codes, the stratified split and a small fit.

Fits here use 10 trees instead of the library's 200 to keep the suite fast;
everything else is the default configuration."""

from __future__ import annotations

import math
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F

from mrrkit.operators import evaluation, model
from mrrkit.operators.customers import unique_customers
from mrrkit.plans import model as jobs
from mrrkit.plans.inputs import Inputs

from tests.conftest import table_dir

SMALL = model.GbtParams(trees=10)


@pytest.fixture(scope="module")
def data_dir():
    return table_dir("sf0.001")


def test_codes_follow_code_point_order(spark):
    # Made-up category values: case, trailing space, accents and a null.
    values = ["Fintech", "fintech", "Fintech ", "Édu", "Zeta", None, "ünï", "日本"]
    df = spark.createDataFrame([(f"C{i}", v) for i, v in enumerate(values)], "customer_id string, industry string")
    codes = {r.value: r.code for r in model.category_codes(df, ["industry"]).collect()}
    texts = sorted({v if v is not None else "nan" for v in values})
    assert codes == {t: i for i, t in enumerate(texts)}


def test_split_quotas_and_repeatability(spark, data_dir):
    customers = unique_customers(Inputs(spark, data_dir).customers).select("customer_id", "churned")
    first = model.stratified_split(customers)
    rows = first.collect()
    n = len(rows)
    test = [r for r in rows if r.is_test]
    assert len(test) == math.ceil(0.2 * n)
    for cls in (0, 1):
        n_c = sum(1 for r in rows if r.churned == cls)
        t_c = len(test) * n_c / n
        got = sum(1 for r in test if r.churned == cls)
        assert math.floor(t_c) <= got <= math.ceil(t_c)
    again = model.stratified_split(customers.repartition(7))
    assert {r.customer_id for r in again.collect() if r.is_test} == {r.customer_id for r in test}


def test_split_brute_force(spark):
    rows = [(f"K{i:03d}", int(i % 3 == 0)) for i in range(61)]
    df = spark.createDataFrame(rows, "customer_id string, churned int")
    got = {r.customer_id for r in model.stratified_split(df, test_fraction=0.25, seed=7).collect() if r.is_test}
    hashed = df.select("customer_id", "churned", F.xxhash64(F.lit(7), F.col("customer_id")).alias("h")).collect()
    # Quotas: ceil(0.25 * 61) = 16 test rows; classes 21 and 40 -> 5.5 and 10.5 -> 5 + 10, one leftover.
    expected = set()
    quotas = {1: 5, 0: 10}
    leftover_class = 1 if (16 * 21) % 61 > (16 * 40) % 61 else 0
    quotas[leftover_class] += 1
    for cls, q in quotas.items():
        ordered = sorted((r for r in hashed if r.churned == cls), key=lambda r: (r.h, r.customer_id))
        expected |= {r.customer_id for r in ordered[:q]}
    assert got == expected


def test_small_fit_scores_and_importances(spark, data_dir, scratch):
    out = str(scratch / "model-out")
    fitted = jobs.load_or_fit(spark, data_dir, SMALL, output_dir=out)
    rows = jobs.split_features(spark, data_dir, out)
    scored = model.score_churn(fitted, model.model_input(rows.where("is_test")))
    probs = [r.churn_probability for r in scored.select("churn_probability").collect()]
    assert probs and all(0.0 <= p <= 1.0 for p in probs)
    assert evaluation.roc_auc(scored).collect()[0].auc > 0.5
    importances = model.feature_importances(spark, fitted).collect()
    assert [r.feature for r in importances] == list(model.FEATURES)
    assert sum(r.importance for r in importances) == pytest.approx(1.0)
    assert jobs.load_or_fit(spark, data_dir, SMALL, output_dir=out) is fitted
    top = model.top_features(model.feature_importances(spark, fitted)).collect()
    assert [r.importance for r in top] == sorted(r.importance for r in top)
    assert any(r.is_top for r in top)


def test_split_does_not_shuffle_rows_by_class(spark, data_dir):
    customers = unique_customers(Inputs(spark, data_dir).customers, "churned", "mrr")
    plan = model.stratified_split(customers)._jdf.queryExecution().optimizedPlan().toString()
    assert "strategy=broadcast" in plan


def test_jobs_follow_the_customer_table(spark, data_dir, scratch):
    folder, out = scratch / "growing", str(scratch / "growing-out")
    customers = Inputs(spark, data_dir).customers.distinct()
    tiny = model.GbtParams(trees=2)
    for n in (150, 300):
        customers.orderBy("customer_id").limit(n).coalesce(1).write.mode("overwrite").parquet(str(folder / "customers.parquet"))
        with ThreadPoolExecutor(3) as pool:  # jobs that start together
            started = [pool.submit(lambda: jobs.split_features(spark, str(folder), out).count()) for _ in range(3)]
            assert [f.result() for f in started] == [n] * 3
        run = jobs.churn_model_run(spark, str(folder), out, tiny).collect()[0]
        assert run.train_rows + run.test_rows == n
        active = customers.orderBy("customer_id").limit(n).where("churned = 0").count()
        assert jobs.model_risk_ranking(spark, str(folder), 1000, out, tiny).count() == active


def test_features_are_worked_out_once_for_the_split(spark, data_dir, scratch, monkeypatch):
    seen = []
    split = model.stratified_split
    monkeypatch.setattr(model, "stratified_split", lambda rows: seen.append((rows, rows.storageLevel.useDisk)) or split(rows))
    stored = jobs.split_features(spark, data_dir, str(scratch / "features-once"))
    (features, kept), = seen
    assert kept and not features.storageLevel.useDisk
    assert stored.count() == features.count()


def test_codes_do_not_depend_on_copies(spark, data_dir):
    customers = Inputs(spark, data_dir).customers
    unique = unique_customers(customers, *model.CATEGORICAL_FEATURES)
    coded = [model.with_category_codes(unique, fitted_on=c).orderBy("customer_id").collect() for c in (None, customers.union(customers))]
    assert coded[0] == coded[1]


def test_registered_jobs_with_a_small_fit(spark, data_dir):
    tiny = model.GbtParams(trees=2)
    described = jobs.fit_churn_model(spark, data_dir, tiny).collect()[0]
    scored = jobs.score_churn(spark, data_dir, tiny)
    customers = Inputs(spark, data_dir).customers.select("customer_id").distinct().count()
    assert scored.count() + described.train_rows == customers and described.trees == 2
    assert jobs.top_features(spark, data_dir, tiny).count() == jobs.feature_importances(spark, data_dir, tiny).count()


def test_training_rows_are_spread_over_the_cores(spark):
    stored = spark.range(60_000).coalesce(1)
    parts = [r["count"] for r in model.spread_rows(stored).groupBy(F.spark_partition_id()).count().collect()]
    assert len(parts) == 3 and max(parts) - min(parts) <= 3
    assert model.spread_rows(spark.range(100)).rdd.getNumPartitions() == 1


def made_up_examples(spark, rows: int):
    """Two features with 6 and 9 values; the label follows them except in every seventh row."""
    a, b = F.pmod(F.col("id") * 5, F.lit(6)), F.pmod(F.col("id") * F.col("id"), F.lit(17))
    label = F.when(F.col("id") % 7 == 0, 1).otherwise((a + b > 9).cast("int")).cast("double")
    raw = spark.range(rows).select(a.cast("double").alias("a"), b.cast("double").alias("b"), label.alias("label"))
    return VectorAssembler(inputCols=["a", "b"], outputCol="features").transform(raw)


def test_equal_examples_are_trained_on_once(spark):
    few, many = (made_up_examples(spark, n) for n in (714 * 2, 714 * 6))
    grouped = [model.grouped_examples(t, 32).collect() for t in (few, many)]
    assert len(grouped[0]) == len(grouped[1]) == few.select("a", "b", "label").distinct().count()
    assert sum(r.weight for r in grouped[1]) == 714 * 6


def test_grouped_fit_equals_a_fit_to_every_row(spark):
    train = made_up_examples(spark, 3000)
    plain = GBTClassifier(maxIter=5, maxDepth=4, stepSize=0.05, seed=model.SEED).fit(train)
    grouped = model.fit_churn_model(train, model.GbtParams(trees=5))
    points = train.select("features").distinct()
    chances = [{r.features: r.churn_probability for r in model.score_churn(m, points).collect()} for m in (plain, grouped)]
    assert len(set(chances[0].values())) > 5 and chances[1] == pytest.approx(chances[0])


def test_bin_values():
    assert model.bin_values([0.0, 0.0, 2.0, 5.0], 3).tolist() == [0.0, 2.0, 5.0]
    # Nine tenths are 0; the rest still share all other bins.
    skewed = model.bin_values([0.0] * 900 + list(range(1, 101)), 11)
    assert len(skewed) >= 10 and skewed[0] == 0 and np.diff(skewed).max() <= 15
