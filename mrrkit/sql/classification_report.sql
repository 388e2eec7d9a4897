-- Per-class precision, recall, F1 and support, then accuracy, macro and weighted averages.
WITH s AS (SELECT churned AS t, prediction AS p FROM churn_scores),
classes AS (SELECT t AS cls FROM s UNION SELECT p FROM s),
k AS (
    SELECT cls,
           (SELECT count(*) FROM s WHERE s.t = cls AND s.p = cls) AS tp,
           (SELECT count(*) FROM s WHERE s.p = cls) AS predicted,
           (SELECT count(*) FROM s WHERE s.t = cls) AS support
    FROM classes
),
r AS (
    SELECT CAST(cls AS VARCHAR) AS label,
           CASE WHEN predicted > 0 THEN tp / predicted ELSE 0.0 END AS precision,
           CASE WHEN support > 0 THEN tp / support ELSE 0.0 END AS recall,
           support, tp
    FROM k
),
f AS (
    SELECT label, precision, recall,
           CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0.0 END AS f1,
           support, tp
    FROM r
)
SELECT label, precision, recall, f1, support FROM f
UNION ALL
SELECT 'accuracy', NULL, NULL, sum(tp) / sum(support), sum(support) FROM f
UNION ALL
SELECT 'macro avg', avg(precision), avg(recall), avg(f1), sum(support) FROM f
UNION ALL
SELECT 'weighted avg', sum(precision * support) / sum(support), sum(recall * support) / sum(support),
       sum(f1 * support) / sum(support), sum(support) FROM f
