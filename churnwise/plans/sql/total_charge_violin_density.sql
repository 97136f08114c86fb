-- Gaussian kernel density of numeric TotalCharges on a 100-point grid per class, with quartiles.
WITH base AS (SELECT *, CASE WHEN regexp_matches(TotalCharges, '^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$') THEN CAST(regexp_extract(TotalCharges, '^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE) END AS tc FROM subscribers WHERE (CASE WHEN regexp_matches(TotalCharges, '^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$') THEN CAST(regexp_extract(TotalCharges, '^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE) END) IS NOT NULL),
v AS (SELECT Churn, tc AS x FROM base WHERE Churn IS NOT NULL),
s AS (
  SELECT Churn, COUNT(*) AS n, stddev_samp(x) * pow(COUNT(*), -0.2) AS h, min(x) AS mn, max(x) AS mx,
         quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3
  FROM v GROUP BY Churn HAVING COUNT(*) >= 2 AND stddev_samp(x) > 0
),
g AS (
  SELECT Churn, k, (mn - 2 * h) + k * ((mx + 2 * h) - (mn - 2 * h)) / 99.0 AS x, n, h, q1, median, q3
  FROM s, range(100) t(k)
)
SELECT g.Churn, g.k::BIGINT AS point, g.x,
       SUM(exp(-0.5 * ((g.x - v.x) / g.h) * ((g.x - v.x) / g.h))) / sqrt(2 * pi()) / (g.n * g.h) AS density,
       g.q1, g.median, g.q3
FROM g JOIN v USING (Churn)
GROUP BY g.Churn, g.k, g.x, g.n, g.h, g.q1, g.median, g.q3
