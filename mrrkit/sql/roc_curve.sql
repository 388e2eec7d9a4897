-- ROC points per distinct score, after the origin.
WITH s AS (SELECT churned AS y, churn_probability AS p FROM churn_scores),
t AS (SELECT count(*) FILTER (WHERE y = 1) AS P, count(*) FILTER (WHERE y = 0) AS N FROM s),
d AS (SELECT DISTINCT p FROM s)
SELECT CAST(NULL AS DOUBLE) AS threshold, CASE WHEN N > 0 THEN 0.0 END AS fpr, CASE WHEN P > 0 THEN 0.0 END AS tpr FROM t
UNION ALL
SELECT d.p,
       (SELECT count(*) FROM s WHERE s.y = 0 AND s.p >= d.p) / nullif(t.N, 0),
       (SELECT count(*) FROM s WHERE s.y = 1 AND s.p >= d.p) / nullif(t.P, 0)
FROM d, t
