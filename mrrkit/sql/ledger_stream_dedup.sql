-- Each distinct ledger row once.
SELECT DISTINCT * FROM mrr_events
