-- Mean monthly charge per lower-cased contract after cleaning, highest first.
WITH filled AS (
  SELECT * REPLACE (coalesce(CASE WHEN regexp_matches(TotalCharges, '^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$') THEN CAST(regexp_extract(TotalCharges, '^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE) END, (SELECT median(CASE WHEN regexp_matches(TotalCharges, '^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$') THEN CAST(regexp_extract(TotalCharges, '^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE) END) FROM subscribers)) AS TotalCharges) FROM subscribers
), cleaned AS (
  SELECT DISTINCT * FROM filled
), banded AS (
  SELECT tenure, MonthlyCharges, lower(Contract) AS Contract, lower(Churn) AS Churn,
    CASE WHEN tenure >= 0 AND tenure < 12 THEN '0-1 yr' WHEN tenure >= 12 AND tenure < 24 THEN '1-2 yrs'
         WHEN tenure >= 24 AND tenure < 48 THEN '2-4 yrs' WHEN tenure >= 48 AND tenure < 72 THEN '4-6 yrs' END AS TenureGroup
  FROM cleaned
  WHERE tenure IS NOT NULL AND MonthlyCharges IS NOT NULL AND Contract IS NOT NULL AND Churn IS NOT NULL
),
m AS (SELECT Contract, avg(MonthlyCharges) AS mean_monthly_charges FROM banded GROUP BY Contract)
SELECT Contract, mean_monthly_charges,
       ROW_NUMBER() OVER (ORDER BY mean_monthly_charges DESC NULLS LAST, Contract ASC)::BIGINT AS rank
FROM m
