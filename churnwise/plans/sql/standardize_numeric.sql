-- The four numeric inputs as z-scores (population sigma, 1 when zero) over labelled rows with a numeric total.
WITH r AS (
  SELECT customerID, SeniorCitizen::DOUBLE AS s, tenure::DOUBLE AS t, MonthlyCharges AS m, CASE WHEN regexp_matches(TotalCharges, '^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$') THEN CAST(regexp_extract(TotalCharges, '^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE) END AS c
  FROM subscribers WHERE (CASE WHEN regexp_matches(TotalCharges, '^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$') THEN CAST(regexp_extract(TotalCharges, '^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE) END) IS NOT NULL AND Churn IN ('Yes', 'No')
), k AS (
  SELECT avg(s) AS ms, coalesce(nullif(stddev_pop(s), 0), 1) AS ss, avg(t) AS mt, coalesce(nullif(stddev_pop(t), 0), 1) AS st,
         avg(m) AS mm, coalesce(nullif(stddev_pop(m), 0), 1) AS sm, avg(c) AS mc, coalesce(nullif(stddev_pop(c), 0), 1) AS sc
  FROM r
)
SELECT customerID, (s - ms) / ss AS SeniorCitizen_z, (t - mt) / st AS tenure_z, (m - mm) / sm AS MonthlyCharges_z,
       (c - mc) / sc AS TotalCharges_z
FROM r, k
