-- Churn shares per tenure band x lower-cased contract after cleaning; empty segments are zeros.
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
bands AS (SELECT * FROM (VALUES ('0-1 yr'), ('1-2 yrs'), ('2-4 yrs'), ('4-6 yrs')) b(TenureGroup)),
contracts AS (SELECT DISTINCT Contract FROM banded),
counts AS (
  SELECT TenureGroup, Contract, COUNT(*) AS n,
         COUNT(*) FILTER (WHERE Churn = 'no') AS n_no, COUNT(*) FILTER (WHERE Churn = 'yes') AS n_yes
  FROM banded WHERE TenureGroup IS NOT NULL GROUP BY TenureGroup, Contract
)
SELECT b.TenureGroup, c.Contract,
       coalesce(n_no::DOUBLE / n, 0.0) AS no, coalesce(n_yes::DOUBLE / n, 0.0) AS yes,
       coalesce((n - n_no - n_yes)::DOUBLE / n, 0.0) AS other
FROM bands b CROSS JOIN contracts c
LEFT JOIN counts k ON k.TenureGroup = b.TenureGroup AND k.Contract = c.Contract
