-- Rows with a numeric total, flagged when at or above the exact 0.75 quantile.
WITH kept AS (SELECT *, CASE WHEN regexp_matches(TotalCharges, '^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$') THEN CAST(regexp_extract(TotalCharges, '^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE) END AS total_charges, (CASE WHEN Churn = 'Yes' THEN 1 WHEN Churn = 'No' THEN 0 END)::DOUBLE AS ChurnFlag FROM subscribers WHERE (CASE WHEN regexp_matches(TotalCharges, '^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$') THEN CAST(regexp_extract(TotalCharges, '^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE) END) IS NOT NULL),
thr AS (SELECT quantile_cont(total_charges, 0.75) AS threshold FROM kept)
SELECT customerID, total_charges, threshold, coalesce(total_charges >= threshold, FALSE) AS is_high_value
FROM kept, thr
