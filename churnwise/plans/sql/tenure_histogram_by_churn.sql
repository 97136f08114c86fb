-- 30 equal-width tenure bins per class over its own range; a value belongs to [e_i, e_i+1), the last bin closed.
WITH v AS (SELECT Churn, tenure::DOUBLE AS x FROM subscribers WHERE Churn IN ('No', 'Yes') AND tenure IS NOT NULL),
r AS (
  SELECT Churn, CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
                CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi
  FROM v GROUP BY Churn
),
e AS (
  SELECT Churn, b, lo + b * ((hi - lo) / 30.0) AS lower, lo + (b + 1) * ((hi - lo) / 30.0) AS upper, hi
  FROM r, range(30) t(b)
)
SELECT e.Churn, e.b::BIGINT AS bin, e.lower, e.upper,
       (SELECT COUNT(*) FROM v WHERE v.Churn = e.Churn AND v.x >= e.lower
          AND (v.x < e.upper OR (e.b = 29 AND v.x <= e.hi)))::BIGINT AS customers
FROM e
