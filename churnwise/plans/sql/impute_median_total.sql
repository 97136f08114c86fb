-- Numeric TotalCharges with nulls filled by the exact median of the numbers.
WITH t AS (SELECT customerID, TotalCharges, CASE WHEN regexp_matches(TotalCharges, '^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$') THEN CAST(regexp_extract(TotalCharges, '^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE) END AS n FROM subscribers)
SELECT customerID, TotalCharges, coalesce(n, (SELECT median(n) FROM t)) AS total_charges FROM t
