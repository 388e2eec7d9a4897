"""Small helpers: approximate counts, exact rounding, stream sources."""

from __future__ import annotations

from pyspark.sql import functions as F

from mrrkit.functions.rounding import round_ratio
from mrrkit.operators import revenue
from mrrkit.plans.inputs import Inputs
from mrrkit.storage import is_directory, source_tag
from mrrkit.streaming.ledger_stream import ledger_source

from tests.conftest import table_dir


def test_approximate_customers_within_five_percent(spark):
    e = Inputs(spark, table_dir("sf0.01")).mrr_events
    exact = {r.month: r.active_customers for r in revenue.mrr_summary(e).collect()}
    approx = {r.month: r.active_customers for r in revenue.approx_active_customers(e).collect()}
    assert approx.keys() == exact.keys()
    assert all(abs(approx[m] - exact[m]) <= 0.05 * exact[m] for m in exact)


def test_rounding_near_the_largest_long(spark):
    n, m = 2**63 - 1, 2**62 + 12345
    row = spark.createDataFrame([(n, m), (-201, 200), (1, 0)], "n long, m long").select(round_ratio(F.col("n"), F.col("m"), 2).alias("r")).collect()
    assert [r.r for r in row] == [2.0, -1.01, None]


def test_stream_source_accepts_a_file_or_a_folder(spark, scratch):
    data = table_dir("sf0.001")
    single = f"{data}/mrr_events.parquet"
    assert not is_directory(spark, single) and is_directory(spark, data)
    assert ledger_source(spark, single).isStreaming
    folder = scratch / "stream-folder"
    Inputs(spark, data).mrr_events.limit(5).write.parquet(str(folder))
    assert ledger_source(spark, str(folder)).isStreaming


def test_source_tags_are_stable_and_distinct():
    assert source_tag("/a") == source_tag("/a")
    assert source_tag("/a") != source_tag("/b")
