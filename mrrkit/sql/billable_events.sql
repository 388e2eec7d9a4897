-- Distinct ledger rows carrying revenue.
SELECT DISTINCT * FROM mrr_events WHERE event_type <> 'churned'
