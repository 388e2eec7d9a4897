-- Exact ROC AUC by counting positive/negative pairs, ties counting a half.
WITH s AS (SELECT churned AS y, churn_probability AS p FROM churn_scores),
pos AS (SELECT p FROM s WHERE y = 1),
neg AS (SELECT p FROM s WHERE y = 0)
SELECT (
    (SELECT sum(CASE WHEN pos.p > neg.p THEN 1.0 WHEN pos.p = neg.p THEN 0.5 ELSE 0.0 END) FROM pos, neg)
    / nullif((SELECT count(*) FROM pos) * (SELECT count(*) FROM neg), 0)
) AS auc
