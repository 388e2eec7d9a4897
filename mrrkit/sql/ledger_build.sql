-- Ledger rebuilt from the snapshot, plan prices and seat offsets at 2024-12-31.
WITH u AS (SELECT DISTINCT * FROM customers),
runs AS (
    SELECT u.customer_id, u.plan, u.channel, u.seats, u.churn_date, p.price,
           CAST(date_trunc('month', u.signup_date) AS DATE) AS s,
           CAST(date_trunc('month', coalesce(u.churn_date, DATE '2024-12-31')) AS DATE) AS e
    FROM u JOIN plans p ON p.plan = u.plan
),
spine AS (
    SELECT runs.*, CAST(unnest(generate_series(CAST(s AS TIMESTAMP), CAST(e AS TIMESTAMP), INTERVAL 1 MONTH)) AS DATE) AS m
    FROM runs WHERE s <= e
),
sc AS (SELECT DISTINCT customer_id, month, seat_delta FROM seat_changes),
priced AS (
    SELECT spine.*, strftime(m, '%Y-%m') AS month,
           CAST(price * greatest(1, seats + coalesce(sc.seat_delta, 0)) AS BIGINT) AS level
    FROM spine LEFT JOIN sc ON sc.customer_id = spine.customer_id AND sc.month = strftime(spine.m, '%Y-%m')
),
ledger AS (
    SELECT customer_id, month, plan, channel,
           CASE WHEN churn_date IS NOT NULL AND m = e THEN 0 ELSE level END AS mrr,
           CASE WHEN churn_date IS NOT NULL AND m = e THEN 'churned'
                WHEN m = s THEN 'new'
                WHEN level > lag(level) OVER (PARTITION BY customer_id ORDER BY m) THEN 'expansion'
                WHEN level < lag(level) OVER (PARTITION BY customer_id ORDER BY m) THEN 'contraction'
                ELSE 'recurring' END AS event_type
    FROM priced
)
SELECT * FROM ledger
