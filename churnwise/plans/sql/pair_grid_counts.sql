-- 2-D binned counts of each ordered pair of the three charge measures per class.
WITH base AS (SELECT *, CASE WHEN regexp_matches(TotalCharges, '^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$') THEN CAST(regexp_extract(TotalCharges, '^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE) END AS tc FROM subscribers WHERE (CASE WHEN regexp_matches(TotalCharges, '^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$') THEN CAST(regexp_extract(TotalCharges, '^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE) END) IS NOT NULL),
u AS (
  SELECT Churn, tenure::DOUBLE AS t, MonthlyCharges AS m, tc AS c FROM base
  WHERE Churn IS NOT NULL AND tenure IS NOT NULL AND MonthlyCharges IS NOT NULL
),
r AS (
  SELECT 't' AS var, CASE WHEN min(t) = max(t) THEN min(t) - 0.5 ELSE min(t) END AS lo,
         CASE WHEN min(t) = max(t) THEN max(t) + 0.5 ELSE max(t) END AS hi FROM u
  UNION ALL SELECT 'm', CASE WHEN min(m) = max(m) THEN min(m) - 0.5 ELSE min(m) END,
         CASE WHEN min(m) = max(m) THEN max(m) + 0.5 ELSE max(m) END FROM u
  UNION ALL SELECT 'c', CASE WHEN min(c) = max(c) THEN min(c) - 0.5 ELSE min(c) END,
         CASE WHEN min(c) = max(c) THEN max(c) + 0.5 ELSE max(c) END FROM u
),
e AS (SELECT var, b, lo + b * ((hi - lo) / 30.0) AS lower, lo + (b + 1) * ((hi - lo) / 30.0) AS upper, hi FROM r, range(30) t(b)),
bt AS (SELECT u.*, (SELECT e.b FROM e WHERE e.var = 't' AND u.t >= e.lower AND (u.t < e.upper OR (e.b = 29 AND u.t <= e.hi))) AS bt,
                   (SELECT e.b FROM e WHERE e.var = 'm' AND u.m >= e.lower AND (u.m < e.upper OR (e.b = 29 AND u.m <= e.hi))) AS bm,
                   (SELECT e.b FROM e WHERE e.var = 'c' AND u.c >= e.lower AND (u.c < e.upper OR (e.b = 29 AND u.c <= e.hi))) AS bc
       FROM u),
p AS (
  SELECT 'tenure' AS x_var, 'MonthlyCharges' AS y_var, Churn, bt AS x_bin, bm AS y_bin FROM bt
  UNION ALL SELECT 'tenure', 'TotalCharges', Churn, bt, bc FROM bt
  UNION ALL SELECT 'MonthlyCharges', 'tenure', Churn, bm, bt FROM bt
  UNION ALL SELECT 'MonthlyCharges', 'TotalCharges', Churn, bm, bc FROM bt
  UNION ALL SELECT 'TotalCharges', 'tenure', Churn, bc, bt FROM bt
  UNION ALL SELECT 'TotalCharges', 'MonthlyCharges', Churn, bc, bm FROM bt
)
SELECT x_var, y_var, Churn, x_bin::BIGINT AS x_bin, y_bin::BIGINT AS y_bin, COUNT(*)::BIGINT AS customers
FROM p GROUP BY ALL
