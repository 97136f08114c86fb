-- Every distinct inserted or updated change scored with the stored lr-2024.10-bal coefficients.
WITH s AS (SELECT DISTINCT ON (change_id) *, CASE WHEN regexp_matches(TotalCharges, '^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$') THEN CAST(regexp_extract(TotalCharges, '^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE) END AS tc FROM subscriber_changes WHERE op IN ('INSERT', 'UPDATE')),
w AS (SELECT DISTINCT * FROM score_weights WHERE model_version = 'lr-2024.10-bal'),
u AS (
  SELECT change_id, 'gender' AS src, gender AS val FROM s
  UNION ALL
  SELECT change_id, 'Partner' AS src, Partner AS val FROM s
  UNION ALL
  SELECT change_id, 'Dependents' AS src, Dependents AS val FROM s
  UNION ALL
  SELECT change_id, 'PhoneService' AS src, PhoneService AS val FROM s
  UNION ALL
  SELECT change_id, 'MultipleLines' AS src, MultipleLines AS val FROM s
  UNION ALL
  SELECT change_id, 'InternetService' AS src, InternetService AS val FROM s
  UNION ALL
  SELECT change_id, 'OnlineSecurity' AS src, OnlineSecurity AS val FROM s
  UNION ALL
  SELECT change_id, 'OnlineBackup' AS src, OnlineBackup AS val FROM s
  UNION ALL
  SELECT change_id, 'DeviceProtection' AS src, DeviceProtection AS val FROM s
  UNION ALL
  SELECT change_id, 'TechSupport' AS src, TechSupport AS val FROM s
  UNION ALL
  SELECT change_id, 'StreamingTV' AS src, StreamingTV AS val FROM s
  UNION ALL
  SELECT change_id, 'StreamingMovies' AS src, StreamingMovies AS val FROM s
  UNION ALL
  SELECT change_id, 'Contract' AS src, Contract AS val FROM s
  UNION ALL
  SELECT change_id, 'PaperlessBilling' AS src, PaperlessBilling AS val FROM s
  UNION ALL
  SELECT change_id, 'PaymentMethod' AS src, PaymentMethod AS val FROM s
),
cat AS (SELECT u.change_id, SUM(w.coefficient) AS c FROM u JOIN w ON w.source_column = u.src AND w.level = u.val GROUP BY 1),
num AS (
  SELECT change_id, SUM(coef * (x - center) / scale) AS c, COUNT(*) FILTER (WHERE x IS NULL) AS nulls
  FROM (
    SELECT s.change_id, w.coefficient AS coef, w.center, w.scale,
           CASE coalesce(w.source_column, w.feature) WHEN 'tenure' THEN s.tenure::DOUBLE
                WHEN 'MonthlyCharges' THEN s.MonthlyCharges WHEN 'TotalCharges' THEN s.tc
                WHEN 'SeniorCitizen' THEN s.SeniorCitizen::DOUBLE END AS x
    FROM s CROSS JOIN w WHERE w.level IS NULL AND w.center IS NOT NULL
  ) GROUP BY 1
),
b AS (SELECT coefficient AS b FROM w WHERE feature = '(intercept)')
SELECT s.change_id, s.customerID, s.changed_at,
       CASE WHEN num.nulls > 0 THEN NULL
            ELSE 1.0 / (1.0 + exp(-(b.b + num.c + coalesce(cat.c, 0.0)))) END AS churn_probability
FROM s CROSS JOIN b LEFT JOIN num USING (change_id) LEFT JOIN cat USING (change_id)
