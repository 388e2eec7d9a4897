-- Numeric features, category codes and the churn label per customer.
WITH u AS (SELECT DISTINCT * FROM customers),
codes AS (
    SELECT customer_id,
           CAST(dense_rank() OVER (ORDER BY coalesce(plan, 'nan')) - 1 AS INTEGER) AS plan_enc,
           CAST(dense_rank() OVER (ORDER BY coalesce(channel, 'nan')) - 1 AS INTEGER) AS channel_enc,
           CAST(dense_rank() OVER (ORDER BY coalesce(industry, 'nan')) - 1 AS INTEGER) AS industry_enc,
           CAST(dense_rank() OVER (ORDER BY coalesce(country, 'nan')) - 1 AS INTEGER) AS country_enc
    FROM u
)
SELECT u.customer_id, u.mrr, u.tenure_months, u.seats, u.nps_score,
       codes.plan_enc, codes.channel_enc, codes.industry_enc, codes.country_enc, u.churned
FROM u JOIN codes USING (customer_id)
