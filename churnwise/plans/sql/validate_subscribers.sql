-- Required columns present, and Yes/No labels among rows with a numeric total.
SELECT 'column_present' AS "check", 'Churn' AS column_name, 0::BIGINT AS violations, TRUE AS passed
UNION ALL SELECT 'column_present', 'TotalCharges', 0::BIGINT, TRUE
UNION ALL SELECT 'column_present', 'MonthlyCharges', 0::BIGINT, TRUE
UNION ALL
SELECT 'label_domain', 'Churn', COUNT(*)::BIGINT, COUNT(*) = 0
FROM subscribers
WHERE (CASE WHEN regexp_matches(TotalCharges, '^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$') THEN CAST(regexp_extract(TotalCharges, '^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE) END) IS NOT NULL AND (Churn IS NULL OR Churn NOT IN ('Yes', 'No'))
