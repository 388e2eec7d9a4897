"""Shared fixtures: one local Spark session, the test-table folders and a
DuckDB connection over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
import tempfile
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = ("customers", "mrr_events", "plans", "seat_changes", "plan_changes", "churn_scores")


def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


def table_dir(name: str) -> str:
    """``sf0.001``, ``sf0.01``, ``sf0.1`` or ``odd`` (the last sits beside them)."""
    root = data_root()
    path = root / name
    if not path.exists():
        path = root.parent / name if (root.parent / name).exists() else path
    return str(path)


@pytest.fixture(scope="session")
def scratch() -> Path:
    return Path(tempfile.mkdtemp(prefix="mrrkit-tests-", dir="/tmp"))


@pytest.fixture(scope="session")
def spark(scratch: Path) -> SparkSession:
    builder = (
        SparkSession.builder.master("local[4]")
        .appName("mrrkit-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.warehouse.dir", str(scratch / "warehouse"))
        .config("spark.driver.memory", "4g")
    )
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir() and not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(str(scratch / "checkpoints"))
    yield session
    session.stop()


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def normalise(value):
    if isinstance(value, decimal.Decimal):
        return float(value)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    return value


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, f"{round(v, 6):.6f}"))
        else:
            out.append((1, str(v)))
    return out


def same_value(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-12)
    return a == b


def assert_same_rows(spark_rows, duck_rows, columns):
    left = sorted([tuple(normalise(v) for v in r) for r in spark_rows], key=_sort_key)
    right = sorted([tuple(normalise(v) for v in r) for r in duck_rows], key=_sort_key)
    assert len(left) == len(right), f"row count {len(left)} != {len(right)}"
    for i, (a, b) in enumerate(zip(left, right)):
        for col, x, y in zip(columns, a, b):
            assert same_value(x, y), f"row {i} column {col}: {x!r} != {y!r}\nspark {a}\nsql   {b}"
