-- Billable MRR of each signup cohort at ages 0..12 and its % of month-0 MRR.
WITH b AS (SELECT DISTINCT * FROM mrr_events WHERE event_type <> 'churned'),
l AS (SELECT customer_id, month, sum(mrr) AS mrr FROM b GROUP BY 1, 2),
u AS (SELECT DISTINCT customer_id, signup_date FROM customers),
j AS (
    SELECT strftime(u.signup_date, '%Y-%m') AS cohort_month,
           CAST(date_diff('month', CAST(date_trunc('month', u.signup_date) AS DATE),
                          CAST(strptime(l.month || '-01', '%Y-%m-%d') AS DATE)) AS INTEGER) AS age,
           l.mrr
    FROM l JOIN u USING (customer_id)
),
g AS (
    SELECT cohort_month, age, CAST(sum(mrr) AS BIGINT) AS mrr, count(*) AS customers
    FROM j WHERE age BETWEEN 0 AND 12 GROUP BY 1, 2
),
w AS (SELECT *, sum(CASE WHEN age = 0 THEN mrr END) OVER (PARTITION BY cohort_month) AS m0 FROM g)
SELECT cohort_month, age, mrr, customers,
       CASE WHEN m0 <> 0 THEN sign(mrr) * sign(m0) * ((2 * abs(mrr) * 100 * 10 + abs(m0)) // (2 * abs(m0))) / 10.0 END AS retention_pct
FROM w
