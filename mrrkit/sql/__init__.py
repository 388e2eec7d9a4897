"""DuckDB SQL that states the result of each deterministic query, one
``<query>.sql`` file per query. Tests run it over the same Parquet tables and
compare with the Spark result."""

from __future__ import annotations

from importlib import resources

from mrrkit.operators.scorecard import FIGURES

# The views published for SQL users, each equal to the query of its name.
METRIC_VIEWS = (
    "mrr_summary",
    "churn_by_plan",
    "channel_performance",
    "cohort_base",
    "cohort_retention",
    "customer_segments",
    "net_revenue_retention",
)


# For views whose rows have no SQL here but are one for each customer.
ONE_ROW_PER_CUSTOMER = "SELECT DISTINCT customer_id FROM customers"


def result_sql() -> dict[str, str]:
    """Query name to SQL text, for every ``.sql`` file in this package, plus
    ``metric_views``, the row count of each view's query, and ``monthly_scorecard``, the
    figures of its metrics' queries."""
    out = {}
    for entry in resources.files(__name__).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[: -len(".sql")]] = entry.read_text(encoding="utf-8")
    out["metric_views"] = "\nUNION ALL\n".join(
        f"SELECT '{name}' AS view_name, count(*) AS row_count FROM (\n{out.get(name, ONE_ROW_PER_CUSTOMER)}\n)" for name in METRIC_VIEWS
    )
    out["monthly_scorecard"] = "\nUNION ALL\n".join(
        f"SELECT month, '{figure}' AS figure, CAST({figure} AS DOUBLE) AS value FROM (\n{out[metric]}\n) WHERE {figure} IS NOT NULL"
        for metric, figures in FIGURES.items()
        for figure in figures
    )
    return dict(sorted(out.items()))
