"""Runnable jobs. Each takes a SparkSession and the folder holding the input
tables (``customers``, ``mrr_events``, ``plans``, ``seat_changes``,
``churn_scores``) and returns a DataFrame. Jobs that store results take an
optional ``output_dir`` (default: the session's warehouse folder)."""
