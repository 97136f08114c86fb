-- Churn rate per tenure band for each of the three contract types.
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
r AS (
  SELECT TenureGroup,
    (COUNT(*) FILTER (WHERE Contract = 'month-to-month' AND Churn = 'yes'))::DOUBLE / nullif(COUNT(*) FILTER (WHERE Contract = 'month-to-month'), 0) AS m,
    (COUNT(*) FILTER (WHERE Contract = 'one year' AND Churn = 'yes'))::DOUBLE / nullif(COUNT(*) FILTER (WHERE Contract = 'one year'), 0) AS o,
    (COUNT(*) FILTER (WHERE Contract = 'two year' AND Churn = 'yes'))::DOUBLE / nullif(COUNT(*) FILTER (WHERE Contract = 'two year'), 0) AS t
  FROM banded WHERE TenureGroup IS NOT NULL GROUP BY TenureGroup
)
SELECT b.TenureGroup, coalesce(m, 0.0) AS month_to_month, coalesce(o, 0.0) AS one_year, coalesce(t, 0.0) AS two_year
FROM bands b LEFT JOIN r USING (TenureGroup)
