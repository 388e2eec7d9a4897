"""Streaming the ledger: loads arrive as files; repeated loads and late rows
are expected, in any order.

* :func:`ledger_stream_dedup` keeps one copy of every ledger row in a table.
  Each micro-batch is compared, on all columns, with the stored rows of the
  months it touches, however old they are.
* :func:`mrr_summary_stream` keeps the monthly summary current: each batch's new
  rows add to the sums of their months, and customers not seen in a month before
  add to its count.

A batch writes to folders named by its id, so one that is replayed after a
failure replaces its own output. The stream's checkpoint lies inside the target
folder: another target starts from the first load again.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mrrkit.operators.revenue import mrr_summary
from mrrkit.schemas import MRR_EVENTS
from mrrkit.storage import data_origin, is_directory, table_path

SUMMARY_SUMS = ("recurring_mrr", "new_mrr", "expansion_mrr", "contraction_mrr", "churned_mrr", "total_mrr")


def ledger_source(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of ledger rows from ``path``: a folder that loads land in, or a
    single Parquet file (then its folder is watched for that file name)."""
    reader = spark.readStream.schema(MRR_EVENTS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_directory(spark, path):
        return reader.parquet(path)
    folder, name = os.path.split(path.rstrip("/"))
    return reader.option("pathGlobFilter", name).parquet(folder)


def _same(columns: list[str]) -> Column:
    return reduce(and_, (F.col(f"new.{c}").eqNullSafe(F.col(f"old.{c}")) for c in columns))


class LedgerTable:
    """Distinct ledger rows stored by batch and month under ``path``."""

    columns = MRR_EVENTS.fieldNames()

    def __init__(self, path: str):
        self.path = path

    def rows(self, spark: SparkSession, batch_id: int) -> DataFrame:
        return spark.read.schema(MRR_EVENTS).parquet(f"{self.path}/batch_id={batch_id}").select(*self.columns)

    def earlier(self, spark: SparkSession, batch_id: int, months: list[str | None]) -> DataFrame | None:
        """Rows of ``months`` from batches before this one."""
        if batch_id == 0 or not is_directory(spark, self.path):
            return None
        schema = spark.createDataFrame([], MRR_EVENTS).schema.add("batch_id", "long")
        stored = spark.read.schema(schema).parquet(self.path).where(F.col("batch_id") < batch_id)
        in_months = F.col("month").isin([m for m in months if m is not None]) | (F.col("month").isNull() & F.lit(None in months))
        return stored.where(in_months).select(*self.columns)

    def add(self, batch: DataFrame, batch_id: int) -> list[str | None]:
        """Store the rows of ``batch`` that no earlier batch had; returns the
        batch's months."""
        spark = batch.sparkSession
        # Reading a load twice costs less than keeping a copy of it.
        months = [r.month for r in batch.select("month").distinct().collect()]
        new, old = batch.distinct(), self.earlier(spark, batch_id, months)
        if old is not None:
            new = new.alias("new").join(old.alias("old"), _same(self.columns), "left_anti")
        # One month's rows meet in few tasks, so that they make few files.
        new.hint("rebalance", "month").write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("month").parquet(
            f"{self.path}/batch_id={batch_id}"
        )
        return months


def run_batches(stream: DataFrame, handler: Callable[[DataFrame, int], object], checkpoint: str) -> None:
    """Give every load that is available to ``handler``, batch by batch, and stop."""
    query = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def run_dedup(spark: SparkSession, source_path: str, sink_path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Process every load available in ``source_path`` into ``sink_path``, stop
    and return the stored rows. Rerunning resumes after the loads processed."""
    table = LedgerTable(sink_path)
    run_batches(ledger_source(spark, source_path, max_files_per_trigger), lambda b, i: table.add(b, i) and None, f"{sink_path}/_checkpoint")
    if not is_directory(spark, f"{sink_path}/batch_id=0"):
        return spark.createDataFrame([], MRR_EVENTS)
    return spark.read.schema(MRR_EVENTS).parquet(sink_path).select(*table.columns)


def ledger_stream_dedup(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Stream ``mrr_events`` of ``data_dir`` into a de-duplicated table and
    return the table's rows. Files that are added later add their rows; if the
    table was replaced, another target starts from its first load."""
    source = f"{data_dir.rstrip('/')}/mrr_events.parquet"
    return run_dedup(spark, source, table_path(spark, f"mrr_events_dedup_{data_origin(spark, source)}", output_dir))


class MonthlySummaryUpdater:
    """``foreachBatch`` handler that folds a micro-batch of ledger rows into the
    monthly summary kept under ``state_dir``."""

    def __init__(self, state_dir: str):
        self.table = LedgerTable(f"{state_dir}/rows")
        self.increments_path = f"{state_dir}/increments"

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        months = self.table.add(batch, batch_id)
        rows = self.table.rows(spark, batch_id) if months else batch.limit(0)
        pairs, old = rows.select("month", "customer_id").distinct(), self.table.earlier(spark, batch_id, months)
        if old is not None:
            pairs = pairs.alias("new").join(old.alias("old"), _same(["month", "customer_id"]), "left_anti")
        counts = pairs.groupBy("month").agg(F.count("customer_id").alias("active_customers"))
        sums = mrr_summary(rows).drop("active_customers")
        increments = sums.join(counts, on="month", how="full_outer").select(
            "month", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in (*SUMMARY_SUMS, "active_customers")]
        )
        increments.write.mode("overwrite").parquet(f"{self.increments_path}/batch_id={batch_id}")


def current_summary(spark: SparkSession, increments_path: str) -> DataFrame:
    """The monthly summary: all stored increments summed per month."""
    columns = (*SUMMARY_SUMS, "active_customers")
    return spark.read.parquet(increments_path).groupBy("month").agg(*[F.sum(c).cast("long").alias(c) for c in columns])


def run_summary(spark: SparkSession, source_path: str, state_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Fold every available load into the summary kept under ``state_dir``,
    stop and return the summary."""
    updater = MonthlySummaryUpdater(state_dir)
    run_batches(ledger_source(spark, source_path, max_files_per_trigger), updater, f"{state_dir}/_checkpoint")
    return current_summary(spark, updater.increments_path)


def mrr_summary_stream(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Stream ``mrr_events`` of ``data_dir`` into the monthly summary and
    return the summary as it stands when the available loads are processed. A
    table that was replaced has a summary of its own."""
    source = f"{data_dir.rstrip('/')}/mrr_events.parquet"
    state_dir = table_path(spark, f"mrr_summary_stream_{data_origin(spark, source)}", output_dir)
    return run_summary(spark, source, state_dir).orderBy("month")
