-- Rows whose MonthlyCharges lie strictly outside their class's 1.5 x IQR fences.
WITH base AS (SELECT *, CASE WHEN regexp_matches(TotalCharges, '^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$') THEN CAST(regexp_extract(TotalCharges, '^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE) END AS tc FROM subscribers WHERE (CASE WHEN regexp_matches(TotalCharges, '^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$') THEN CAST(regexp_extract(TotalCharges, '^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE) END) IS NOT NULL),
q AS (
  SELECT Churn, quantile_cont(MonthlyCharges, 0.25) AS q1, quantile_cont(MonthlyCharges, 0.75) AS q3
  FROM base WHERE Churn IS NOT NULL AND MonthlyCharges IS NOT NULL GROUP BY Churn
)
SELECT b.customerID, b.Churn, b.MonthlyCharges FROM base b JOIN q USING (Churn)
WHERE b.MonthlyCharges < q.q1 - 1.5 * (q.q3 - q.q1) OR b.MonthlyCharges > q.q3 + 1.5 * (q.q3 - q.q1)
