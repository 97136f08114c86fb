-- Every subscriber row scored by every stored model: probability and 0.5-threshold prediction.
WITH s AS (SELECT ROW_NUMBER() OVER () AS rid, *, CASE WHEN regexp_matches(TotalCharges, '^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$') THEN CAST(regexp_extract(TotalCharges, '^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE) END AS tc FROM subscribers),
w AS (SELECT DISTINCT * FROM score_weights),
m AS (SELECT DISTINCT model_version FROM w),
u AS (
  SELECT rid, 'gender' AS src, gender AS val FROM s
  UNION ALL
  SELECT rid, 'Partner' AS src, Partner AS val FROM s
  UNION ALL
  SELECT rid, 'Dependents' AS src, Dependents AS val FROM s
  UNION ALL
  SELECT rid, 'PhoneService' AS src, PhoneService AS val FROM s
  UNION ALL
  SELECT rid, 'MultipleLines' AS src, MultipleLines AS val FROM s
  UNION ALL
  SELECT rid, 'InternetService' AS src, InternetService AS val FROM s
  UNION ALL
  SELECT rid, 'OnlineSecurity' AS src, OnlineSecurity AS val FROM s
  UNION ALL
  SELECT rid, 'OnlineBackup' AS src, OnlineBackup AS val FROM s
  UNION ALL
  SELECT rid, 'DeviceProtection' AS src, DeviceProtection AS val FROM s
  UNION ALL
  SELECT rid, 'TechSupport' AS src, TechSupport AS val FROM s
  UNION ALL
  SELECT rid, 'StreamingTV' AS src, StreamingTV AS val FROM s
  UNION ALL
  SELECT rid, 'StreamingMovies' AS src, StreamingMovies AS val FROM s
  UNION ALL
  SELECT rid, 'Contract' AS src, Contract AS val FROM s
  UNION ALL
  SELECT rid, 'PaperlessBilling' AS src, PaperlessBilling AS val FROM s
  UNION ALL
  SELECT rid, 'PaymentMethod' AS src, PaymentMethod AS val FROM s
),
cat AS (
  SELECT u.rid, w.model_version, SUM(w.coefficient) AS c
  FROM u JOIN w ON w.source_column = u.src AND w.level = u.val GROUP BY ALL
),
num AS (
  SELECT rid, model_version, SUM(coef * (x - center) / scale) AS c, COUNT(*) FILTER (WHERE x IS NULL) AS nulls
  FROM (
    SELECT s.rid, w.model_version, w.coefficient AS coef, w.center, w.scale,
           CASE coalesce(w.source_column, w.feature) WHEN 'tenure' THEN s.tenure::DOUBLE WHEN 'MonthlyCharges' THEN s.MonthlyCharges
                WHEN 'TotalCharges' THEN s.tc WHEN 'SeniorCitizen' THEN s.SeniorCitizen::DOUBLE END AS x
    FROM s CROSS JOIN w WHERE w.level IS NULL AND w.center IS NOT NULL
  ) GROUP BY ALL
),
b AS (SELECT model_version, coefficient AS b FROM w WHERE feature = '(intercept)'),
p AS (
  SELECT s.customerID, m.model_version,
         CASE WHEN num.nulls > 0 THEN NULL
              ELSE 1.0 / (1.0 + exp(-(b.b + num.c + coalesce(cat.c, 0.0)))) END AS churn_probability
  FROM s CROSS JOIN m
  LEFT JOIN num ON num.rid = s.rid AND num.model_version = m.model_version
  LEFT JOIN cat ON cat.rid = s.rid AND cat.model_version = m.model_version
  LEFT JOIN b ON b.model_version = m.model_version
)
SELECT customerID, model_version, churn_probability,
       CASE WHEN churn_probability IS NULL THEN NULL WHEN churn_probability > 0.5 THEN 1 ELSE 0 END::BIGINT AS predicted_churn
FROM p
