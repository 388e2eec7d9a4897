-- Headline figures of the snapshot and the AUC of the given scores.
WITH u AS (SELECT DISTINCT * FROM customers),
s AS (SELECT churned AS y, churn_probability AS p FROM churn_scores),
pos AS (SELECT p FROM s WHERE y = 1),
neg AS (SELECT p FROM s WHERE y = 0)
SELECT count(*) AS total_customers,
       count(*) FILTER (WHERE churned = 0) AS active_customers,
       CAST(coalesce(sum(mrr) FILTER (WHERE churned = 0), 0) AS BIGINT) AS total_mrr,
       avg(churned) AS churn_rate,
       avg(mrr * tenure_months) AS avg_ltv,
       (SELECT sum(CASE WHEN pos.p > neg.p THEN 1.0 WHEN pos.p = neg.p THEN 0.5 ELSE 0.0 END) FROM pos, neg)
         / nullif((SELECT count(*) FROM pos) * (SELECT count(*) FROM neg), 0) AS model_auc
FROM u
