"""Readers and writers of the subscription tables."""

from mrrkit.sources.tables import (
    read_churn_scores,
    read_customers,
    read_mrr_events,
    read_plans,
    read_seat_changes,
    read_table,
)

__all__ = [
    "read_churn_scores",
    "read_customers",
    "read_mrr_events",
    "read_plans",
    "read_seat_changes",
    "read_table",
]
