-- Churn rate per tenure band over rows labelled exactly Yes or No.
WITH b AS (
  SELECT CASE WHEN tenure >= 0 AND tenure < 12 THEN '0-1 yr' WHEN tenure >= 12 AND tenure < 24 THEN '1-2 yrs'
              WHEN tenure >= 24 AND tenure < 48 THEN '2-4 yrs' WHEN tenure >= 48 AND tenure < 72 THEN '4-6 yrs' END AS g,
         CASE WHEN Churn = 'Yes' THEN 1 ELSE 0 END AS y
  FROM subscribers WHERE Churn IN ('Yes', 'No')
), c AS (SELECT g, COUNT(*) AS n, SUM(y) AS churned FROM b WHERE g IS NOT NULL GROUP BY g),
bands AS (SELECT * FROM (VALUES ('0-1 yr', 0), ('1-2 yrs', 1), ('2-4 yrs', 2), ('4-6 yrs', 3)) v(TenureGroup, band_ordinal))
SELECT TenureGroup, band_ordinal::INTEGER AS band_ordinal, coalesce(n, 0)::BIGINT AS customers,
       coalesce(churned, 0)::BIGINT AS churned, churned::DOUBLE / n AS churn_rate
FROM bands LEFT JOIN c ON c.g = bands.TenureGroup
