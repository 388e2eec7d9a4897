"""Properties on generated ledgers, checked against brute-force Python."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from mrrkit.operators import cohorts, revenue, segments
from mrrkit.plans.inputs import Inputs
from mrrkit.schemas import MRR_EVENTS

from tests.conftest import table_dir

MONTHS = ["2023-11", "2023-12", "2024-01", "2024-02", "2024-03"]
TS = dt.datetime(2024, 4, 1)

row = st.tuples(
    st.sampled_from(["A", "B", "C"]),
    st.sampled_from(MONTHS),
    st.sampled_from(["Starter", "Growth"]),
    st.sampled_from([0, 49, 98, 149]),
    st.sampled_from(["new", "recurring", "expansion", "contraction", "churned", None]),
)


def next_month(m: str) -> str:
    y, mo = map(int, m.split("-"))
    return f"{y + mo // 12}-{mo % 12 + 1:02d}"


def brute_nrr(rows):
    distinct = set(rows)
    out = defaultdict(lambda: [0, 0])
    for c1, m1, _, v1, t1 in distinct:
        if t1 is None or t1 == "churned":
            continue
        for c2, m2, _, v2, _ in distinct:
            if c2 == c1 and m2 == next_month(m1):
                out[m1][0] += v1
                out[m1][1] += v2
    return {m: tuple(v) for m, v in out.items()}


def levels(rows):
    lv = defaultdict(int)
    for c, m, _, v, _ in set(rows):
        lv[(c, m)] += v
    return lv


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(row, min_size=1, max_size=25))
def test_pairing_metrics_match_brute_force(spark, rows):
    full = [(c, m, p, None, v, t, TS) for c, m, p, v, t in rows]
    df = spark.createDataFrame(full + full[:3], MRR_EVENTS)

    got = {r.month: (r.starting_mrr, r.ending_mrr) for r in revenue.net_revenue_retention(df).collect()}
    assert got == brute_nrr(rows)

    lv = levels(rows)
    customers = {c for c, _ in lv}
    bridge = {r.month: r for r in revenue.mrr_bridge(df, MONTHS[0], MONTHS[-1]).collect()}
    for i, m in enumerate(MONTHS):
        p = MONTHS[i - 1] if i else None
        prev = {c: (lv.get((c, p), 0) if p else 0) for c in customers}
        cur = {c: lv.get((c, m), 0) for c in customers}
        r = bridge[m]
        assert r.opening_mrr == sum(prev.values()) and r.closing_mrr == sum(cur.values())
        assert r.new_mrr == sum(cur[c] for c in customers if prev[c] == 0 and cur[c] > 0)
        assert r.churned_mrr == sum(prev[c] for c in customers if prev[c] > 0 and cur[c] == 0)
        assert r.closing_mrr == r.opening_mrr + r.new_mrr + r.expansion_mrr - r.contraction_mrr - r.churned_mrr

    billable = {(c, m) for c, m, _, _, t in set(rows) if t is not None and t != "churned"}
    present = set(lv)
    expected = defaultdict(lambda: [0, 0])
    for c, m in billable:
        if (c, next_month(m)) in present:
            expected[m][0] += lv[(c, m)]
            expected[m][1] += lv[(c, next_month(m))]
    got = {r.month: (r.starting_mrr, r.ending_mrr) for r in revenue.customer_level_nrr(df).collect()}
    assert got == {m: tuple(v) for m, v in expected.items()}


def test_survival_never_rises_and_segments_add_up(spark):
    c = Inputs(spark, table_dir("odd")).customers
    by_cohort = defaultdict(list)
    for r in cohorts.cohort_survival(c).orderBy("cohort", "month").collect():
        by_cohort[r.cohort].append(r.retention)
    assert all(len(v) == 13 and all(a >= b for a, b in zip(v, v[1:])) for v in by_cohort.values())
    total = sum(r.customers for r in segments.segment_distribution(c).collect())
    assert total == c.select("customer_id").distinct().count()
