"""Watching the ledger for paying customers whose next billing does not arrive.

Each micro-batch first stores its new ledger rows by month. Then the months are
examined whose deadline has passed, if the batch brought rows that matter to them or
if they were never examined before. Only the stored rows of such a month and the one
before are read. A month's latest report replaces its earlier ones, so rows that come
late, in any order, fill in when a customer's billing arrived.

Reports lie in folders named by the batch. A batch that is replayed after a failure
replaces its own, so a restart neither loses nor repeats a report.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mrrkit.functions.months import calendar_months
from mrrkit.operators.revenue import FIRST_MONTH, LAST_MONTH
from mrrkit.operators.spells import deadline_seconds, silent_customers
from mrrkit.storage import data_origin, is_directory, table_path
from mrrkit.streaming.ledger_stream import LedgerTable, ledger_source, run_batches

# A row without a customer says that a month was examined.
REPORT = "turn string, customer_id string, month string, last_mrr long, arrived_at timestamp"


class SilenceReports:
    """``foreachBatch`` handler that keeps the reports under ``state_dir``. ``now`` is
    the time by which deadlines have passed or not; by default, the clock's."""

    def __init__(self, state_dir: str, now: dt.datetime | None = None):
        self.table = LedgerTable(f"{state_dir}/rows")
        self.path = f"{state_dir}/reports"
        self.now = now

    def _stored(self, spark: SparkSession, before: str | None = None) -> DataFrame:
        if not is_directory(spark, self.path):
            return spark.createDataFrame([], REPORT)
        stored = spark.read.schema(REPORT).parquet(self.path)
        return stored if before is None else stored.where(F.col("turn") < before)

    def _examine(self, spark: SparkSession, batch_id: int, turn: str, touched: list[str]) -> None:
        now = self.now or dt.datetime.now(dt.timezone.utc)
        months = spark.range(1).select(F.explode(calendar_months(FIRST_MONTH, LAST_MONTH)).alias("month"))
        passed = [r.month for r in months.where((F.col("month") > FIRST_MONTH) & (deadline_seconds("month") < F.lit(int(now.timestamp())))).orderBy("month").collect()]
        known = {r.month for r in self._stored(spark, turn).select("month").distinct().collect()}
        calendar = [r.month for r in months.orderBy("month").collect()]
        before = dict(zip(calendar[1:], calendar))
        due = [m for m in passed if m not in known or m in touched or before[m] in touched]
        if not due:
            return
        rows = self.table.earlier(spark, batch_id + 1, sorted({*due, *(before[m] for m in due)}))
        examined = spark.createDataFrame([(m,) for m in due], "month string").select(F.lit(None).cast("string").alias("customer_id"), "month")
        reports = examined if rows is None else silent_customers(rows, F.col("month").isin(due)).unionByName(examined, allowMissingColumns=True)
        reports.write.mode("overwrite").parquet(f"{self.path}/turn={turn}")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        touched = self.table.add(batch, batch_id)
        self._examine(batch.sparkSession, batch_id, f"{batch_id:010d}", touched)

    def catch_up(self, spark: SparkSession) -> None:
        """Examine months whose deadline has passed since the last batch."""
        last = self._stored(spark).agg(F.max("turn")).first()[0]
        if last is not None:
            batch_id = int(last[:10])
            self._examine(spark, 1 << 40, f"{batch_id:010d}-{int(last[11:] or 0) + 1:06d}", [])

    def current(self, spark: SparkSession) -> DataFrame:
        """The latest report of every month."""
        latest = F.max("turn").over(Window.partitionBy("month"))
        stored = self._stored(spark).withColumn("latest", latest).where("turn = latest and customer_id is not null")
        return stored.select("customer_id", "month", "last_mrr", "arrived_at")


def run_silence_reports(
    spark: SparkSession, source_path: str, state_dir: str, now: dt.datetime | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Process every load available in ``source_path``, stop and return the reports as
    they stand. Rerunning resumes after the loads processed."""
    reports = SilenceReports(state_dir, now)
    run_batches(ledger_source(spark, source_path, max_files_per_trigger), reports, f"{state_dir}/_checkpoint")
    reports.catch_up(spark)
    return reports.current(spark)


def silent_customers_stream(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Stream ``mrr_events`` of ``data_dir`` and report who paid for a month but sent
    nothing for the next within 30 days of its end, and since when billing is back."""
    source = f"{data_dir.rstrip('/')}/mrr_events.parquet"
    return run_silence_reports(spark, source, table_path(spark, f"silent_customers_{data_origin(spark, source)}", output_dir))
