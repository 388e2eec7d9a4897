"""Jobs that keep the customer history current from monthly exports.

The changes of each export lie in a folder of their own below that of its month, and
nothing is replaced: of several finished folders of a month, the newest counts. A merge
that fails leaves the history as it was.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mrrkit.operators import history
from mrrkit.storage import finished_version, folder_names, next_version


def _merged(spark: SparkSession, path: str) -> dict[str, str]:
    """Month and folder of every export merged so far, in month order."""
    found = {month: finished_version(spark, f"{path}/{month}", newest=True) for month in folder_names(spark, path)}
    return {month: folder for month, folder in found.items() if folder}


def _changes(spark: SparkSession, folders: list[str]) -> DataFrame:
    return spark.read.schema(history.CHANGES).parquet(*folders) if folders else spark.createDataFrame([], history.CHANGES)


def merge_export(spark: SparkSession, path: str, export: DataFrame, month: str) -> None:
    """Merge the customer export of ``month`` (``yyyy-MM``) into the history at ``path``.

    Only customer_id, plan and churned are read. The latest export can be merged again:
    if it is the same, so is the history, and if it was corrected, the correction holds.
    An export older than the latest is refused, since later ones build on it."""
    merged = _merged(spark, path)
    if merged and month < max(merged):
        raise ValueError(f"the export of {month} is older than that of {max(merged)}, which is already merged")
    earlier = [m for m in merged if m < month]
    changes = _changes(spark, [merged[m] for m in earlier])
    found = history.export_changes(changes, export, month, max(earlier, default=None))
    found.write.parquet(next_version(spark, f"{path}/{month}"))


def customer_history(spark: SparkSession, path: str) -> DataFrame:
    """The history at ``path``: when each customer had which plan and churn flag."""
    return history.customer_periods(_changes(spark, list(_merged(spark, path).values())))
