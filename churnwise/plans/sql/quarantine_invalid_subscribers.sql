-- Rows unusable for scoring, with the reason: non-numeric total, bad label, or both.
WITH t AS (
  SELECT *, (CASE WHEN regexp_matches(TotalCharges, '^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$') THEN CAST(regexp_extract(TotalCharges, '^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE) END) IS NOT NULL AS total_ok, coalesce(Churn IN ('Yes', 'No'), FALSE) AS label_ok
  FROM subscribers
)
SELECT * EXCLUDE (total_ok, label_ok),
       CASE WHEN NOT total_ok AND NOT label_ok THEN 'both'
            WHEN NOT total_ok THEN 'total_charges' ELSE 'label' END AS reason
FROM t WHERE NOT total_ok OR NOT label_ok
