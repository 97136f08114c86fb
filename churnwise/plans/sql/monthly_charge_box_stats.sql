-- Quartiles, whiskers and outlier count of MonthlyCharges per churn class.
WITH base AS (SELECT *, CASE WHEN regexp_matches(TotalCharges, '^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$') THEN CAST(regexp_extract(TotalCharges, '^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE) END AS tc FROM subscribers WHERE (CASE WHEN regexp_matches(TotalCharges, '^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$') THEN CAST(regexp_extract(TotalCharges, '^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE) END) IS NOT NULL),
v AS (SELECT Churn, MonthlyCharges AS x FROM base WHERE Churn IS NOT NULL AND MonthlyCharges IS NOT NULL),
q AS (
  SELECT Churn, COUNT(*) AS n, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
         quantile_cont(x, 0.75) AS q3
  FROM v GROUP BY Churn
),
w AS (
  SELECT q.Churn, min(v.x) FILTER (WHERE v.x >= q.q1 - 1.5 * (q.q3 - q.q1)) AS whisker_low,
         max(v.x) FILTER (WHERE v.x <= q.q3 + 1.5 * (q.q3 - q.q1)) AS whisker_high
  FROM q JOIN v USING (Churn) GROUP BY q.Churn
)
SELECT q.Churn, q.n::BIGINT AS n, q.q1, q.median, q.q3, w.whisker_low, w.whisker_high,
       (SELECT COUNT(*) FROM v WHERE v.Churn = q.Churn AND (v.x < w.whisker_low OR v.x > w.whisker_high))::BIGINT AS outliers
FROM q JOIN w USING (Churn)
