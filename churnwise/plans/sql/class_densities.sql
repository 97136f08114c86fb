-- Per-variable class kernel densities (200 points, cut 3) scaled by class share.
WITH base AS (SELECT *, CASE WHEN regexp_matches(TotalCharges, '^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$') THEN CAST(regexp_extract(TotalCharges, '^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE) END AS tc FROM subscribers WHERE (CASE WHEN regexp_matches(TotalCharges, '^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$') THEN CAST(regexp_extract(TotalCharges, '^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE) END) IS NOT NULL),
v AS (
  SELECT 'tenure' AS variable, Churn, tenure::DOUBLE AS x FROM base WHERE Churn IS NOT NULL
  UNION ALL SELECT 'MonthlyCharges', Churn, MonthlyCharges FROM base WHERE Churn IS NOT NULL
  UNION ALL SELECT 'TotalCharges', Churn, tc FROM base WHERE Churn IS NOT NULL
),
vv AS (SELECT * FROM v WHERE x IS NOT NULL),
tot AS (SELECT variable, COUNT(*) AS big_n FROM vv GROUP BY variable),
s AS (
  SELECT variable, Churn, COUNT(*) AS n, stddev_samp(x) * pow(COUNT(*), -0.2) AS h, min(x) AS mn, max(x) AS mx
  FROM vv GROUP BY variable, Churn HAVING COUNT(*) >= 2 AND stddev_samp(x) > 0
),
g AS (
  SELECT s.variable, s.Churn, k, (mn - 3 * h) + k * ((mx + 3 * h) - (mn - 3 * h)) / 199.0 AS x, n, h, tot.big_n
  FROM s JOIN tot USING (variable), range(200) t(k)
)
SELECT g.variable, g.Churn, g.k::BIGINT AS point, g.x,
       (g.n::DOUBLE / g.big_n) * SUM(exp(-0.5 * ((g.x - vv.x) / g.h) * ((g.x - vv.x) / g.h))) / sqrt(2 * pi()) / (g.n * g.h) AS density
FROM g JOIN vv ON vv.variable = g.variable AND vv.Churn = g.Churn
GROUP BY g.variable, g.Churn, g.k, g.x, g.n, g.h, g.big_n
