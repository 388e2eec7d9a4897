"""CSV export of the snapshot and the ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mrrkit.plans.inputs import Inputs
from mrrkit.sources.csv_io import write_csv
from mrrkit.storage import source_tag, table_path


def csv_export(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write ``customers`` and ``mrr_events`` as headed CSV folders (replacing
    earlier output) and return the rows written per table."""
    t = Inputs(spark, data_dir)
    tag = source_tag(data_dir)
    written = []
    for name, df in (("customers", t.customers), ("mrr_events", t.mrr_events)):
        rows = write_csv(df, table_path(spark, f"csv_{tag}/{name}.csv", output_dir))
        written.append((name, rows))
    return spark.createDataFrame(written, "table string, rows bigint")
