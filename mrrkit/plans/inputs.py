"""Lazy access to the input tables of one folder."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from mrrkit.sources.tables import read_table


class Inputs:
    """The subscription tables stored in ``data_dir`` (Parquet by default)."""

    def __init__(self, spark: SparkSession, data_dir: str, fmt: str = "parquet"):
        self.spark = spark
        self.data_dir = data_dir
        self.fmt = fmt

    def _read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name, self.fmt)

    @cached_property
    def customers(self) -> DataFrame:
        return self._read("customers")

    @cached_property
    def mrr_events(self) -> DataFrame:
        return self._read("mrr_events")

    @cached_property
    def plans(self) -> DataFrame:
        return self._read("plans")

    @cached_property
    def seat_changes(self) -> DataFrame:
        return self._read("seat_changes")

    @cached_property
    def plan_changes(self) -> DataFrame:
        return self._read("plan_changes")

    @cached_property
    def churn_scores(self) -> DataFrame:
        return self._read("churn_scores")
