-- Frequency and rank of each stored level of four demographic and label columns.
WITH s AS (
  SELECT 'gender' AS column_name, gender AS level FROM subscribers
  UNION ALL SELECT 'Partner', Partner FROM subscribers
  UNION ALL SELECT 'Dependents', Dependents FROM subscribers
  UNION ALL SELECT 'Churn', Churn FROM subscribers
), c AS (
  SELECT column_name, level, COUNT(*)::BIGINT AS customers
  FROM s WHERE level IS NOT NULL GROUP BY column_name, level
)
SELECT column_name, level, customers,
       ROW_NUMBER() OVER (PARTITION BY column_name ORDER BY customers DESC, level ASC)::BIGINT AS rank
FROM c
