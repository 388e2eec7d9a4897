"""A nine-customer snapshot whose results were worked out by hand."""

from __future__ import annotations

import datetime as dt

from mrrkit.schemas import CHURN_SCORES, CUSTOMERS, PLANS, SEAT_CHANGES

D = dt.date

# customer_id, signup, churn, plan, channel, industry, seats, mrr, tenure, churned, nps, country, expected segment
CUSTOMERS_ROWS = [
    ("CUST0001", D(2024, 1, 6), None, "Business", "Referral", "Media", 1, 399, 12, 0, -10, "US", "Champion"),
    ("CUST0002", D(2024, 1, 7), None, "Enterprise", "Partner", "Fintech", 2, 1998, 11, 0, 50, "UK", "Loyal"),
    ("CUST0003", D(2024, 1, 1), D(2024, 1, 31), "Starter", "Paid Search", "Media", 1, 49, 1, 1, 5, "US", "Early Churn"),
    ("CUST0004", D(2024, 1, 20), None, "Starter", "Organic", "Education", 1, 49, 11, 0, -1, "DE", "At Risk"),
    ("CUST0005", D(2024, 7, 4), None, "Growth", "Organic", "Logistics", 1, 149, 6, 0, 30, "US", "Loyal"),
    ("CUST0006", D(2024, 7, 10), D(2024, 11, 7), "Growth", "Direct", "Fintech", 3, 447, 4, 1, 10, "CA", "Lost"),
    ("CUST0007", D(2024, 9, 2), None, "Starter", "Referral", "Healthcare", 1, 49, 4, 0, 0, "FR", "Active"),
    ("CUST0008", D(2024, 9, 3), None, "Growth", "Direct", "Media", 2, 298, 3, 0, -20, "AU", "New"),
    ("CUST0009", D(2024, 9, 15), D(2024, 12, 14), "Business", "Paid Search", "Education", 2, 798, 3, 1, 15, "Other", "Early Churn"),
]

SEAT_ROWS = [("CUST0006", "2024-08", 1), ("CUST0007", "2024-10", -1), ("CUST0008", "2024-11", -1)]

PLAN_ROWS = [("Starter", 49), ("Growth", 149), ("Business", 399), ("Enterprise", 999)]

SCORE_ROWS = [
    ("S1", 1, 1, 0.9),
    ("S2", 1, 1, 0.7),
    ("S3", 0, 1, 0.7),
    ("S4", 0, 0, 0.5),
    ("S5", 1, 0, 0.3),
    ("S6", 0, 0, 0.1),
]


def customers(spark):
    return spark.createDataFrame([r[:12] for r in CUSTOMERS_ROWS], CUSTOMERS)


def expected_segments():
    return {r[0]: r[12] for r in CUSTOMERS_ROWS}


def seat_changes(spark):
    return spark.createDataFrame(SEAT_ROWS, SEAT_CHANGES)


def plans(spark):
    return spark.createDataFrame(PLAN_ROWS, PLANS)


def scores(spark):
    return spark.createDataFrame(SCORE_ROWS, CHURN_SCORES)
