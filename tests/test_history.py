"""Customer exports merged one after another. The exports are made up for the test."""

from __future__ import annotations

import random

import pytest

from mrrkit.operators.history import CHANGES, customers_in, export_changes
from mrrkit.plans.history import customer_history, merge_export

EXPORT = "customer_id string, plan string, churned int"


def rows(df):
    return sorted(map(tuple, df.collect()))


def test_periods_follow_the_exports(spark, scratch):
    path = str(scratch / "history")
    exports = {
        "2024-01": [("a", "Starter", 0), ("a", "Starter", 0), ("b", "Growth", 0), (None, "Growth", 0)],
        "2024-02": [("a", "Growth", 0), ("b", "Growth", 0), ("c", None, 0)],
        # No export was made in March.
        "2024-04": [("a", "Growth", 1), ("c", None, 0)],
        "2024-05": [("a", "Growth", 1), ("b", "Growth", 0), ("c", None, 0)],
    }
    for month, export in exports.items():
        merge_export(spark, path, spark.createDataFrame(export, EXPORT), month)
    expected = {
        ("a", "Starter", 0, "2024-01", "2024-01"),
        ("a", "Growth", 0, "2024-02", "2024-02"),
        ("a", "Growth", 1, "2024-04", None),
        ("b", "Growth", 0, "2024-01", "2024-02"),
        ("b", "Growth", 0, "2024-05", None),
        ("c", None, 0, "2024-02", None),
    }
    assert set(map(tuple, customer_history(spark, path).collect())) == expected

    merge_export(spark, path, spark.createDataFrame(exports["2024-05"], EXPORT), "2024-05")
    assert set(map(tuple, customer_history(spark, path).collect())) == expected
    with pytest.raises(ValueError, match="older"):
        merge_export(spark, path, spark.createDataFrame(exports["2024-02"], EXPORT), "2024-02")

    # A corrected export replaces what the first one said.
    merge_export(spark, path, spark.createDataFrame([("a", "Growth", 1), ("c", None, 0)], EXPORT), "2024-05")
    corrected = expected - {("b", "Growth", 0, "2024-05", None)}
    assert set(map(tuple, customer_history(spark, path).collect())) == corrected


def test_history_gives_back_every_export(spark, scratch):
    path, draw = str(scratch / "history-random"), random.Random(5)
    exports = {}
    for n in range(1, 7):
        listed = draw.sample(range(30), draw.randint(0, 30))
        exports[f"2024-{n:02d}"] = [(f"c{i:02d}", draw.choice(["Starter", "Growth"]), draw.randint(0, 1)) for i in sorted(listed)]
    for month, export in exports.items():
        merge_export(spark, path, spark.createDataFrame(export, EXPORT), month)
    periods = customer_history(spark, path)
    for month, export in exports.items():
        assert rows(customers_in(periods, month)) == export


def test_no_exports_give_an_empty_history(spark, scratch):
    assert customer_history(spark, str(scratch / "history-none")).count() == 0


def test_merging_sorts_and_moves_each_row_once(spark, capsys):
    found = export_changes(spark.createDataFrame([], CHANGES), spark.createDataFrame([("a", "Growth", 0)], EXPORT), "2024-01", None)
    found.explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 1 and "Join" not in plan
