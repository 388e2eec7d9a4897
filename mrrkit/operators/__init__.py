"""Metrics as functions from DataFrames to a DataFrame.

``c`` is a customer snapshot (:data:`mrrkit.schemas.CUSTOMERS`), ``e`` a
ledger (:data:`mrrkit.schemas.MRR_EVENTS`). Operators are lazy: they return a
plan and never collect customer-level rows.
"""
