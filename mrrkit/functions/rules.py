"""Business rules as column expressions: segments, plan tiers and labels."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Plan tiers from cheapest to most expensive.
PLAN_TIERS = ("Starter", "Growth", "Business", "Enterprise")

# Segment names, in the order their rules are tried.
SEGMENTS = ("Champion", "Loyal", "New", "At Risk", "Early Churn", "Lost", "Active")


@dataclass(frozen=True)
class SegmentThresholds:
    """Thresholds of the rule-based segmentation (all inclusive)."""

    champion_tenure: int = 12
    champion_mrr: int = 399
    loyal_tenure: int = 6
    loyal_mrr: int = 149
    new_max_tenure: int = 3
    early_churn_max_tenure: int = 3


def segment(
    churned: Column | None = None,
    tenure: Column | None = None,
    mrr: Column | None = None,
    nps: Column | None = None,
    t: SegmentThresholds = SegmentThresholds(),
) -> Column:
    """The first matching segment rule; a null NPS never counts as negative.

    Active customers: Champion (long tenure, high MRR), Loyal (medium tenure,
    mid MRR), New (short tenure), At Risk (negative NPS). Churned customers:
    Early Churn (short tenure) or Lost. Anything else, including a churned flag
    that is neither 0 nor 1, is Active.
    """
    churned = F.col("churned") if churned is None else churned
    tenure = F.col("tenure_months") if tenure is None else tenure
    mrr = F.col("mrr") if mrr is None else mrr
    nps = F.col("nps_score") if nps is None else nps
    active = churned == 0
    lost = churned == 1
    return (
        F.when(active & (tenure >= t.champion_tenure) & (mrr >= t.champion_mrr), "Champion")
        .when(active & (tenure >= t.loyal_tenure) & (mrr >= t.loyal_mrr), "Loyal")
        .when(active & (tenure <= t.new_max_tenure), "New")
        .when(active & (nps < 0), "At Risk")
        .when(lost & (tenure <= t.early_churn_max_tenure), "Early Churn")
        .when(lost, "Lost")
        .otherwise("Active")
    )


def tier_rank(plan: Column, order: tuple[str, ...] = PLAN_TIERS) -> Column:
    """1-based position of the plan in ``order``; null for unlisted plans."""
    position = F.array_position(F.array(*[F.lit(p) for p in order]), plan)
    return F.nullif(position, F.lit(0)).cast("int")


def display_label(feature: Column) -> Column:
    """Chart label of a feature column name: drop ``_enc``, underscores to
    spaces, each word capitalised (``tenure_months`` -> ``Tenure Months``)."""
    return F.initcap(F.regexp_replace(F.regexp_replace(feature, "_enc", ""), "_", " "))
