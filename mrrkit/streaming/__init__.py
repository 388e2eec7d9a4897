"""Structured Streaming jobs over ledger loads."""
