"""Declared-schema readers for the five subscription tables.

A table called ``name`` lives in ``data_dir`` as ``name.parquet`` (a file or a
folder of parts) or, with ``fmt="csv"``, as a headed CSV folder ``name.csv``.
Schemas are never inferred: see :mod:`mrrkit.schemas`. Parquet scans get
column pruning and predicate pushdown from Catalyst as soon as a job selects or
filters, so readers return the whole declared schema and let the plan prune it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from mrrkit.schemas import TABLE_SCHEMAS

# An unquoted empty field is null; a quoted empty field ("") is an empty
# string. The parser returns unquoted empty fields as the null marker and only
# that marker is read as null, so the two stay apart.
CSV_NULL_MARKER = "\u0000"

CSV_OPTIONS = {
    "header": "true",
    "nullValue": CSV_NULL_MARKER,
    "emptyValue": "",
    "dateFormat": "yyyy-MM-dd",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "FAILFAST",
}


def read_path(spark: SparkSession, path: str, schema: StructType, fmt: str = "parquet") -> DataFrame:
    reader = spark.read.schema(schema)
    if fmt == "parquet":
        return reader.parquet(path)
    if fmt == "csv":
        # Free text can hold line breaks; such a file cannot be split.
        if "industry" in schema.fieldNames():
            return reader.options(**CSV_OPTIONS, multiLine="true").csv(path)
        names = spark.read.options(**CSV_OPTIONS).csv(path).columns
        if "loaded_at" in schema.fieldNames() and "loaded_at" not in names:
            rows = spark.read.schema(StructType([f for f in schema if f.name != "loaded_at"])).options(**CSV_OPTIONS).csv(path)
            return rows.withColumn("loaded_at", F.lit(None).cast("timestamp")).select(*schema.fieldNames())
        return reader.options(**CSV_OPTIONS).csv(path)
    raise ValueError(f"unsupported format {fmt!r}; use 'parquet' or 'csv'")


def read_table(spark: SparkSession, data_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read table ``name`` from ``data_dir`` with its declared schema."""
    schema = TABLE_SCHEMAS[name]
    return read_path(spark, f"{data_dir.rstrip('/')}/{name}.{fmt}", schema, fmt)


def read_customers(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    return read_table(spark, data_dir, "customers", fmt)


def read_mrr_events(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    return read_table(spark, data_dir, "mrr_events", fmt)


def read_plans(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    return read_table(spark, data_dir, "plans", fmt)


def read_seat_changes(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    return read_table(spark, data_dir, "seat_changes", fmt)


def read_churn_scores(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    return read_table(spark, data_dir, "churn_scores", fmt)
