-- Pearson correlation of every pair of the numeric measures and the churn flag.
WITH u AS (
  SELECT tenure::DOUBLE AS tenure, MonthlyCharges, CASE WHEN regexp_matches(TotalCharges, '^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$') THEN CAST(regexp_extract(TotalCharges, '^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE) END AS TotalCharges,
         SeniorCitizen::DOUBLE AS SeniorCitizen,
         CASE Churn WHEN 'Yes' THEN 1.0 WHEN 'No' THEN 0.0 END::DOUBLE AS ChurnFlag
  FROM subscribers
), k AS (
  SELECT * FROM u
  WHERE tenure IS NOT NULL AND MonthlyCharges IS NOT NULL AND SeniorCitizen IS NOT NULL
    AND TotalCharges IS NOT NULL AND ChurnFlag IS NOT NULL
), c AS (
  SELECT COUNT(*)::BIGINT AS n,
    corr(tenure, MonthlyCharges) AS c01, corr(tenure, TotalCharges) AS c02,
    corr(tenure, SeniorCitizen) AS c03, corr(tenure, ChurnFlag) AS c04,
    corr(MonthlyCharges, TotalCharges) AS c12, corr(MonthlyCharges, SeniorCitizen) AS c13,
    corr(MonthlyCharges, ChurnFlag) AS c14, corr(TotalCharges, SeniorCitizen) AS c23,
    corr(TotalCharges, ChurnFlag) AS c24, corr(SeniorCitizen, ChurnFlag) AS c34
  FROM k
), p AS (
  SELECT 'tenure' AS var_a, 'MonthlyCharges' AS var_b, n, c01 AS r FROM c
  UNION ALL SELECT 'tenure', 'TotalCharges', n, c02 FROM c
  UNION ALL SELECT 'tenure', 'SeniorCitizen', n, c03 FROM c
  UNION ALL SELECT 'tenure', 'ChurnFlag', n, c04 FROM c
  UNION ALL SELECT 'MonthlyCharges', 'TotalCharges', n, c12 FROM c
  UNION ALL SELECT 'MonthlyCharges', 'SeniorCitizen', n, c13 FROM c
  UNION ALL SELECT 'MonthlyCharges', 'ChurnFlag', n, c14 FROM c
  UNION ALL SELECT 'TotalCharges', 'SeniorCitizen', n, c23 FROM c
  UNION ALL SELECT 'TotalCharges', 'ChurnFlag', n, c24 FROM c
  UNION ALL SELECT 'SeniorCitizen', 'ChurnFlag', n, c34 FROM c
)
SELECT var_a, var_b, n, CASE WHEN isnan(r) THEN NULL ELSE r END AS pearson FROM p
