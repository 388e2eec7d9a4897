-- 30-bin density histogram of scores per true class over the class's own range.
WITH s AS (SELECT churned AS label, churn_probability AS x FROM churn_scores),
b0 AS (SELECT label, min(x) AS lo0, max(x) AS hi0, count(*) AS n_rows FROM s GROUP BY label),
b AS (
    SELECT label, n_rows,
           CASE WHEN lo0 = hi0 THEN lo0 - 0.5 ELSE lo0 END AS lo,
           CASE WHEN lo0 = hi0 THEN hi0 + 0.5 ELSE hi0 END AS hi
    FROM b0
),
bw AS (SELECT *, (hi - lo) / 30.0 AS w FROM b),
raw AS (
    SELECT s.label, s.x, bw.lo, bw.w,
           greatest(least(CAST(floor((s.x - bw.lo) / bw.w) AS INTEGER), 29), 0) AS b
    FROM s JOIN bw USING (label)
),
fixed AS (
    SELECT label,
           CASE WHEN x < lo + b * w THEN b - 1
                WHEN b < 29 AND x >= lo + (b + 1) * w THEN b + 1
                ELSE b END AS bin
    FROM raw
),
counts AS (SELECT label, bin, count(*) AS n FROM fixed GROUP BY label, bin),
spine AS (SELECT bw.*, CAST(i AS INTEGER) AS bin FROM bw, range(0, 30) t(i))
SELECT spine.label, spine.bin, lo + spine.bin * w AS lower,
       CASE WHEN spine.bin = 29 THEN hi ELSE lo + (spine.bin + 1) * w END AS upper,
       coalesce(counts.n, 0) AS n,
       coalesce(counts.n, 0) / (n_rows * w) AS density
FROM spine LEFT JOIN counts ON counts.label = spine.label AND counts.bin = spine.bin
