-- Slots of the scoring model's feature vector: four numerics, then each text column's stored levels
-- (code-point order, null last as 'nan') among labelled rows with a numeric total.
WITH r AS (SELECT * FROM subscribers WHERE (CASE WHEN regexp_matches(TotalCharges, '^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$') THEN CAST(regexp_extract(TotalCharges, '^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE) END) IS NOT NULL AND Churn IN ('Yes', 'No')),
lv AS (
  SELECT DISTINCT 0 AS col_order, 'gender' AS source_column, gender AS level, gender IS NULL AS is_null FROM r
  UNION ALL
  SELECT DISTINCT 1 AS col_order, 'Partner' AS source_column, Partner AS level, Partner IS NULL AS is_null FROM r
  UNION ALL
  SELECT DISTINCT 2 AS col_order, 'Dependents' AS source_column, Dependents AS level, Dependents IS NULL AS is_null FROM r
  UNION ALL
  SELECT DISTINCT 3 AS col_order, 'PhoneService' AS source_column, PhoneService AS level, PhoneService IS NULL AS is_null FROM r
  UNION ALL
  SELECT DISTINCT 4 AS col_order, 'MultipleLines' AS source_column, MultipleLines AS level, MultipleLines IS NULL AS is_null FROM r
  UNION ALL
  SELECT DISTINCT 5 AS col_order, 'InternetService' AS source_column, InternetService AS level, InternetService IS NULL AS is_null FROM r
  UNION ALL
  SELECT DISTINCT 6 AS col_order, 'OnlineSecurity' AS source_column, OnlineSecurity AS level, OnlineSecurity IS NULL AS is_null FROM r
  UNION ALL
  SELECT DISTINCT 7 AS col_order, 'OnlineBackup' AS source_column, OnlineBackup AS level, OnlineBackup IS NULL AS is_null FROM r
  UNION ALL
  SELECT DISTINCT 8 AS col_order, 'DeviceProtection' AS source_column, DeviceProtection AS level, DeviceProtection IS NULL AS is_null FROM r
  UNION ALL
  SELECT DISTINCT 9 AS col_order, 'TechSupport' AS source_column, TechSupport AS level, TechSupport IS NULL AS is_null FROM r
  UNION ALL
  SELECT DISTINCT 10 AS col_order, 'StreamingTV' AS source_column, StreamingTV AS level, StreamingTV IS NULL AS is_null FROM r
  UNION ALL
  SELECT DISTINCT 11 AS col_order, 'StreamingMovies' AS source_column, StreamingMovies AS level, StreamingMovies IS NULL AS is_null FROM r
  UNION ALL
  SELECT DISTINCT 12 AS col_order, 'Contract' AS source_column, Contract AS level, Contract IS NULL AS is_null FROM r
  UNION ALL
  SELECT DISTINCT 13 AS col_order, 'PaperlessBilling' AS source_column, PaperlessBilling AS level, PaperlessBilling IS NULL AS is_null FROM r
  UNION ALL
  SELECT DISTINCT 14 AS col_order, 'PaymentMethod' AS source_column, PaymentMethod AS level, PaymentMethod IS NULL AS is_null FROM r
), slots AS (
  SELECT 0 AS grp, 0 AS col_order, 'SeniorCitizen' AS source_column, NULL AS level, FALSE AS is_null, 0 AS sub
  UNION ALL SELECT 0, 1, 'tenure', NULL, FALSE, 0
  UNION ALL SELECT 0, 2, 'MonthlyCharges', NULL, FALSE, 0
  UNION ALL SELECT 0, 3, 'TotalCharges', NULL, FALSE, 0
  UNION ALL SELECT 1, col_order, source_column, coalesce(level, 'nan'), is_null, 0 FROM lv
)
SELECT (ROW_NUMBER() OVER (ORDER BY grp, col_order, is_null, CAST(level AS BLOB)) - 1)::BIGINT AS slot,
       CASE WHEN grp = 0 THEN source_column ELSE source_column || '_' || level END AS feature,
       source_column, level
FROM slots
