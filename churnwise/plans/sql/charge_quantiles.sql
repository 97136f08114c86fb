-- Exact quartiles and median, interpolated at (n - 1) * q, of three charge measures.
WITH v AS (
  SELECT 'tenure' AS column_name, tenure::DOUBLE AS v FROM subscribers
  UNION ALL SELECT 'MonthlyCharges', MonthlyCharges FROM subscribers
  UNION ALL SELECT 'TotalCharges', CASE WHEN regexp_matches(TotalCharges, '^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$') THEN CAST(regexp_extract(TotalCharges, '^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE) END FROM subscribers
), g AS (
  SELECT column_name, q FROM (VALUES ('tenure'), ('MonthlyCharges'), ('TotalCharges')) a(column_name),
       (VALUES (0.25::DOUBLE), (0.5::DOUBLE), (0.75::DOUBLE)) b(q)
), r AS (
  SELECT column_name, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS q2, quantile_cont(v, 0.75) AS q3
  FROM v WHERE v IS NOT NULL GROUP BY column_name
)
SELECT g.column_name, g.q,
       CASE g.q WHEN 0.25 THEN r.q1 WHEN 0.5 THEN r.q2 ELSE r.q3 END AS value
FROM g LEFT JOIN r USING (column_name)
