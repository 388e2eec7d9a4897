"""Jobs that build, refresh and check the MRR ledger.

The built ledger is stored as Parquet partitioned by ``month``, so monthly
queries prune to the months they read and a single month can be rebuilt and
replaced on its own.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mrrkit.operators import ledger, plan_moves
from mrrkit.operators.customers import SNAPSHOT_DATE
from mrrkit.plans.inputs import Inputs
from mrrkit.schemas import BUILT_LEDGER
from mrrkit.sources.tables import read_path
from mrrkit.storage import new_version, source_tag, table_path

LEDGER_TABLE = "mrr_ledger"


def ledger_location(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> str:
    """Folder of the ledger built from the tables in ``data_dir``."""
    return table_path(spark, f"{LEDGER_TABLE}_{source_tag(data_dir)}", output_dir)


def read_built_ledger(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(BUILT_LEDGER).parquet(path).select(*BUILT_LEDGER.fieldNames())


def month_spine(spark: SparkSession, data_dir: str, as_of: dt.date = SNAPSHOT_DATE) -> DataFrame:
    return ledger.month_spine(Inputs(spark, data_dir).customers, as_of)


def ledger_build(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: dt.date = SNAPSHOT_DATE,
) -> DataFrame:
    """Build the whole ledger from the snapshot, prices and seat offsets,
    replace the stored ledger table with it and return the stored table.

    The returned DataFrame reads the stored files: consume it before a later
    job (such as :func:`ledger_month_refresh`) replaces them."""
    t = Inputs(spark, data_dir)
    built = ledger.build_mrr_events(t.customers, t.plans, as_of, t.seat_changes)
    path = ledger_location(spark, data_dir, output_dir)
    # One month's rows meet in few tasks, large months in several.
    built.hint("rebalance", "month").write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("month").parquet(path)
    return read_built_ledger(spark, path)


def ledger_month_refresh(
    spark: SparkSession,
    data_dir: str,
    month: str = "2024-12",
    output_dir: str | None = None,
    as_of: dt.date = SNAPSHOT_DATE,
) -> DataFrame:
    """Rebuild one month and replace only that month's partition of the stored
    ledger; other months are untouched and reruns leave the same table."""
    t = Inputs(spark, data_dir)
    rows = ledger.build_ledger_month(t.customers, t.plans, month, as_of, t.seat_changes)
    path = ledger_location(spark, data_dir, output_dir)
    # The month's own folder, so that a month without rows ends up empty.
    rows.drop("month").write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(f"{path}/month={month}")
    return read_built_ledger(spark, path).where(F.col("month") == month)


def ledger_reconciliation(spark: SparkSession, data_dir: str, as_of: dt.date = SNAPSHOT_DATE) -> DataFrame:
    t = Inputs(spark, data_dir)
    return ledger.ledger_reconciliation(t.mrr_events, t.customers, t.plans, t.seat_changes, as_of)


def snapshot_ledger_check(spark: SparkSession, data_dir: str, month: str = "2024-12") -> DataFrame:
    t = Inputs(spark, data_dir)
    return ledger.snapshot_ledger_check(t.customers, t.mrr_events, month)


def ledger_lifetime_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Inputs(spark, data_dir)
    return ledger.ledger_lifetime_revenue(t.mrr_events, t.customers)


def mrr_change_causes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, as_of: dt.date = SNAPSHOT_DATE
) -> DataFrame:
    """Build the ledger with each month's own plan, store it in a new folder and
    tell MRR changes by plan moves from those by seats."""
    t = Inputs(spark, data_dir)
    path = new_version(table_path(spark, f"{LEDGER_TABLE}_by_plan", output_dir))
    plan_moves.build_ledger_by_plan(t.customers, t.plans, t.plan_changes, t.seat_changes, as_of).write.parquet(path)
    return plan_moves.mrr_change_causes(read_built_ledger(spark, path))


def load_ledger_csv(spark: SparkSession, csv_path: str, output_dir: str | None = None) -> DataFrame:
    """Load a headed ledger CSV without load times into a new ledger table and
    return it. Empty fields are null; equal lines are all kept, since they may be
    different subscriptions of one customer."""
    path = new_version(table_path(spark, f"{LEDGER_TABLE}_loaded", output_dir))
    read_path(spark, csv_path, BUILT_LEDGER, "csv").write.parquet(path)
    return read_built_ledger(spark, path)
