"""Declared schemas of the input tables and of the stored outputs.

Inputs are always read with these schemas, never inferred, so a malformed file
fails loudly and every job sees the same types.
"""

from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

CUSTOMERS = StructType(
    [
        StructField("customer_id", StringType()),
        StructField("signup_date", DateType()),
        StructField("churn_date", DateType()),
        StructField("plan", StringType()),
        StructField("channel", StringType()),
        StructField("industry", StringType()),
        StructField("seats", IntegerType()),
        StructField("mrr", LongType()),
        StructField("tenure_months", IntegerType()),
        StructField("churned", IntegerType()),
        StructField("nps_score", IntegerType()),
        StructField("country", StringType()),
    ]
)

MRR_EVENTS = StructType(
    [
        StructField("customer_id", StringType()),
        StructField("month", StringType()),
        StructField("plan", StringType()),
        StructField("channel", StringType()),
        StructField("mrr", LongType()),
        StructField("event_type", StringType()),
        StructField("loaded_at", TimestampType()),
    ]
)

# A ledger built from the snapshot carries no load time.
BUILT_LEDGER = StructType([f for f in MRR_EVENTS.fields if f.name != "loaded_at"])

PLANS = StructType(
    [
        StructField("plan", StringType()),
        StructField("price", LongType()),
    ]
)

SEAT_CHANGES = StructType(
    [
        StructField("customer_id", StringType()),
        StructField("month", StringType()),
        StructField("seat_delta", IntegerType()),
    ]
)

PLAN_CHANGES = StructType(
    [
        StructField("customer_id", StringType()),
        StructField("month", StringType()),
        StructField("plan", StringType()),
    ]
)

CHURN_SCORES = StructType(
    [
        StructField("customer_id", StringType()),
        StructField("churned", IntegerType()),
        StructField("prediction", IntegerType()),
        StructField("churn_probability", DoubleType()),
    ]
)

TABLE_SCHEMAS = {
    "customers": CUSTOMERS,
    "mrr_events": MRR_EVENTS,
    "plans": PLANS,
    "seat_changes": SEAT_CHANGES,
    "plan_changes": PLAN_CHANGES,
    "churn_scores": CHURN_SCORES,
}
