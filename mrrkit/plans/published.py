"""The ledger as a catalog table from which metrics read without shuffling its rows.

Every ledger metric starts from the distinct rows and mostly adds them up by customer and
month. The published table has its copies removed and is bucketed by just these two
columns, so Spark finds equal rows, and those of a customer's month, already together.
The month keeps a customer with very many rows from filling one bucket.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mrrkit.operators.scorecard import monthly_scorecard as scorecard
from mrrkit.plans.inputs import Inputs
from mrrkit.storage import data_bytes, new_version, source_tag, table_path

LEDGER_KEY = ("customer_id", "month")

# Stored bytes for which a bucket is made, and the fewest buckets. One task reads a
# bucket and holds its distinct rows, which take some twenty times their stored size.
BUCKET_BYTES = 8 << 20
MIN_BUCKETS = 8


def publish_ledger(spark: SparkSession, data_dir: str, table: str, output_dir: str | None = None, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """Publish the distinct ledger rows of ``data_dir`` as catalog table ``table`` and
    return it, for use with any function of :mod:`mrrkit.operators.revenue`.

    The rows go to a new folder and the table is then pointed at it, so queries that
    still read the table of an earlier call can finish."""
    buckets = max(MIN_BUCKETS, -(-data_bytes(spark, f"{data_dir.rstrip('/')}/mrr_events.parquet") // bucket_bytes))
    rows = Inputs(spark, data_dir).mrr_events.distinct().repartition(buckets, *LEDGER_KEY)
    path = new_version(table_path(spark, f"{table}_rows", output_dir))
    rows.write.mode("overwrite").bucketBy(buckets, *LEDGER_KEY).option("path", path).saveAsTable(table)
    return spark.table(table)


def monthly_scorecard(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Publish the ledger, then write and return all its monthly figures."""
    name = f"mrr_ledger_{source_tag(data_dir)}"
    ledger = publish_ledger(spark, data_dir, name, output_dir)
    path = new_version(table_path(spark, f"monthly_scorecard_{source_tag(data_dir)}", output_dir))
    scorecard(ledger).repartition(1).write.parquet(path)
    return spark.read.parquet(path)
