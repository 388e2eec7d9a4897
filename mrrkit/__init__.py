"""mrrkit: subscription revenue analytics on Apache Spark.

The library turns a customer snapshot and a monthly recurring-revenue (MRR)
ledger into revenue, retention, churn, cohort, segment and churn-model results.
Every operator is a plain function from DataFrames to a DataFrame, built from
Spark SQL expressions so Catalyst can prune, push down and fuse the work.

Packages:

* ``mrrkit.sources``   - declared-schema readers, CSV export, ingest checks.
* ``mrrkit.functions`` - column expressions (months, rounding, segment rules)
  and scalable exact ranking helpers.
* ``mrrkit.operators`` - the metrics themselves, DataFrame in, DataFrame out.
* ``mrrkit.plans``     - runnable jobs: read tables from a folder, run an
  operator, write results where a job stores them.
* ``mrrkit.streaming`` - Structured Streaming jobs over ledger loads.
"""

__version__ = "0.1.0"
