"""Streaming jobs fed in several loads, with a repeated load and restarts."""

from __future__ import annotations

import datetime as dt
import shutil
from collections import Counter
from pathlib import Path

from pyspark.sql import functions as F

from mrrkit.operators import revenue, spells
from mrrkit.plans.inputs import Inputs
from mrrkit.schemas import MRR_EVENTS
from mrrkit.streaming import ledger_stream, silent_customers

from tests.conftest import assert_same_rows, table_dir


def land(df, scratch: Path, landing: Path, name: str) -> None:
    """Write ``df`` as one Parquet file named ``name`` into ``landing``."""
    staging = scratch / f"staging-{landing.name}-{name}"
    df.coalesce(1).write.mode("overwrite").parquet(str(staging))
    part = next(staging.glob("part-*.parquet"))
    landing.mkdir(parents=True, exist_ok=True)
    shutil.copy(part, landing / f"{name}.parquet")


def loads(spark):
    events = Inputs(spark, table_dir("sf0.001")).mrr_events
    first = events.where(F.col("loaded_at") < "2023-06-01")
    second = events.where((F.col("loaded_at") >= "2023-06-01") & (F.col("loaded_at") < "2024-06-01"))
    third = events.where(F.col("loaded_at") >= "2024-06-01")
    return events, [first, second], [third, second.where(F.col("month") >= "2023-10")]


def distinct(df):
    return Counter(map(tuple, df.distinct().collect()))


def test_dedup_stream_keeps_every_row_in_any_order(spark, scratch):
    events, early, late = loads(spark)
    landing, sink = scratch / "landing-dedup", str(scratch / "dedup-sink")
    # Newest first, one load with repeated rows, and restarts between loads.
    for i, df in enumerate([*late, *early]):
        land(df, scratch, landing, f"load-{i}")
        stored = ledger_stream.run_dedup(spark, str(landing), sink, max_files_per_trigger=1)
    stored = ledger_stream.run_dedup(spark, str(landing), sink)
    assert Counter(map(tuple, stored.select(*events.columns).collect())) == distinct(events)


def test_each_target_gets_all_rows(spark, scratch):
    for target in ("one", "two"):
        stored = ledger_stream.ledger_stream_dedup(spark, table_dir("sf0.001"), str(scratch / f"dedup-{target}"))
        assert stored.count() == Inputs(spark, table_dir("sf0.001")).mrr_events.distinct().count()


def test_summary_stream_updates_late_months_once(spark, scratch):
    events, early, late = loads(spark)
    landing, state = scratch / "landing-summary", str(scratch / "summary-state")
    for i, df in enumerate([*late, *early]):
        land(df, scratch, landing, f"load-{i}")
        if i % 2:
            ledger_stream.run_summary(spark, str(landing), state, max_files_per_trigger=1)
    got = ledger_stream.run_summary(spark, str(landing), state)
    expected = revenue.mrr_summary(events)
    assert set(got.columns) == set(expected.columns)
    assert_same_rows(got.select(*expected.columns).collect(), expected.collect(), expected.columns)


def test_streams_follow_a_replaced_table(spark, scratch):
    events, out = Inputs(spark, table_dir("sf0.001")).mrr_events, str(scratch / "replaced-out")
    folder = scratch / "replaced"
    for rows in (events.where("month < '2022-06'"), events.where("month >= '2022-04'")):
        land(rows, scratch, folder, "mrr_events")
        stored = ledger_stream.ledger_stream_dedup(spark, str(folder), out)
        assert Counter(map(tuple, stored.select(*events.columns).collect())) == distinct(rows)
        expected = revenue.mrr_summary(rows)
        found = ledger_stream.mrr_summary_stream(spark, str(folder), out)
        assert_same_rows(found.select(*expected.columns).collect(), expected.collect(), expected.columns)


def test_silence_is_reported_when_its_deadline_has_passed(spark, scratch):
    events, early, late = loads(spark)
    landing, state = scratch / "landing-silent", str(scratch / "silent-state")
    seen = None
    # Newest loads first, with restarts, while time goes on.
    for i, df in enumerate([*late, *early]):
        land(df, scratch, landing, f"load-{i}")
        now = dt.datetime(2023 + i // 2, 6, 15, tzinfo=dt.timezone.utc)
        found = silent_customers.run_silence_reports(spark, str(landing), state, now, max_files_per_trigger=1)
        seen = df if seen is None else seen.union(df)
        passed = spells.deadline_seconds("month") < int(now.timestamp())
        expected = spells.silent_customers(seen).where(passed).select(*found.columns)
        assert_same_rows(found.collect(), expected.collect(), found.columns)
    # No new load, but the last deadlines pass.
    final = silent_customers.run_silence_reports(spark, str(landing), state)
    assert_same_rows(final.collect(), spells.silent_customers(events).select(*final.columns).collect(), final.columns)
    assert final.where("arrived_at is not null").count() and final.where("arrived_at is null").count()


def test_a_load_is_not_kept_in_memory(spark, scratch, monkeypatch):
    row = ("CUST0001", "2024-02", "Business", "Referral", 399, "new", dt.datetime(2024, 3, 1))
    batch = spark.createDataFrame([row, row], MRR_EVENTS)
    kept = []
    monkeypatch.setattr(type(batch), "persist", lambda df, *_: kept.append(df) or df)
    table = ledger_stream.LedgerTable(str(scratch / "unkept"))
    assert table.add(batch, 0) and not kept
    assert table.rows(spark, 0).count() == 1
