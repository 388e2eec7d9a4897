"""Headed CSV export and import that round-trip every row and value.

Text is written as given: leading and trailing spaces are kept (Spark trims
them on write by default), values with commas, quotes or line breaks are
quoted, dates are ``yyyy-MM-dd``, timestamps ISO 8601 with microseconds and
offset, and a null is an empty field while an empty string is ``""``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from mrrkit.sources.tables import CSV_OPTIONS

WRITE_OPTIONS = {
    "header": "true",
    "dateFormat": "yyyy-MM-dd",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "escape": '"',
    "quoteAll": "false",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


def write_csv(df: DataFrame, path: str) -> int:
    """Write ``df`` as a headed CSV folder at ``path``, replacing earlier
    output, and return the number of rows written (counted while writing)."""
    observed = Observation("csv_rows")
    df.observe(observed, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").options(
        **WRITE_OPTIONS
    ).csv(path)
    return int(observed.get["rows"])


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a folder written by :func:`write_csv` with a declared schema. Values
    can hold line breaks, so each part file is read by one task."""
    return spark.read.schema(schema).options(**CSV_OPTIONS, multiLine="true").csv(path)
