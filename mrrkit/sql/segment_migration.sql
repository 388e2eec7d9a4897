-- Segments of every month-end snapshot, each beside that of the month before.
WITH u AS (SELECT DISTINCT customer_id, signup_date, churn_date, mrr, nps_score FROM customers),
ends AS (SELECT last_day(CAST(unnest(generate_series(DATE '2022-01-01', DATE '2024-12-01', INTERVAL 1 MONTH)) AS DATE)) AS d),
s AS (
    SELECT *, coalesce(churn_date <= d, false) AS gone,
           floor(date_diff('day', signup_date, CASE WHEN churn_date <= d THEN churn_date ELSE d END) / 30) AS tenure
    FROM u JOIN ends ON signup_date <= d
),
g AS (
    SELECT customer_id, d, CASE
        WHEN NOT gone AND tenure >= 12 AND mrr >= 399 THEN 'Champion'
        WHEN NOT gone AND tenure >= 6 AND mrr >= 149 THEN 'Loyal'
        WHEN NOT gone AND tenure <= 3 THEN 'New'
        WHEN NOT gone AND nps_score < 0 THEN 'At Risk'
        WHEN gone AND tenure <= 3 THEN 'Early Churn'
        WHEN gone THEN 'Lost' ELSE 'Active' END AS segment
    FROM s
)
SELECT strftime(b.d, '%Y-%m') AS month, a.segment AS from_segment, b.segment AS to_segment, count(*) AS customers
FROM g b LEFT JOIN g a ON a.customer_id = b.customer_id AND a.d = last_day(CAST(b.d - INTERVAL 1 MONTH AS DATE))
GROUP BY ALL
