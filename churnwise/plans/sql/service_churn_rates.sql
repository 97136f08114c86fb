-- Churn rate of each stored level of each service and billing option.
WITH s AS (
  SELECT 'PhoneService' AS column_name, PhoneService AS level, Churn FROM subscribers WHERE Churn IN ('Yes', 'No')
  UNION ALL
  SELECT 'MultipleLines' AS column_name, MultipleLines AS level, Churn FROM subscribers WHERE Churn IN ('Yes', 'No')
  UNION ALL
  SELECT 'InternetService' AS column_name, InternetService AS level, Churn FROM subscribers WHERE Churn IN ('Yes', 'No')
  UNION ALL
  SELECT 'OnlineSecurity' AS column_name, OnlineSecurity AS level, Churn FROM subscribers WHERE Churn IN ('Yes', 'No')
  UNION ALL
  SELECT 'OnlineBackup' AS column_name, OnlineBackup AS level, Churn FROM subscribers WHERE Churn IN ('Yes', 'No')
  UNION ALL
  SELECT 'DeviceProtection' AS column_name, DeviceProtection AS level, Churn FROM subscribers WHERE Churn IN ('Yes', 'No')
  UNION ALL
  SELECT 'TechSupport' AS column_name, TechSupport AS level, Churn FROM subscribers WHERE Churn IN ('Yes', 'No')
  UNION ALL
  SELECT 'StreamingTV' AS column_name, StreamingTV AS level, Churn FROM subscribers WHERE Churn IN ('Yes', 'No')
  UNION ALL
  SELECT 'StreamingMovies' AS column_name, StreamingMovies AS level, Churn FROM subscribers WHERE Churn IN ('Yes', 'No')
  UNION ALL
  SELECT 'PaperlessBilling' AS column_name, PaperlessBilling AS level, Churn FROM subscribers WHERE Churn IN ('Yes', 'No')
)
SELECT column_name, level, COUNT(*)::BIGINT AS customers,
       COUNT(*) FILTER (WHERE Churn = 'Yes')::BIGINT AS churned,
       (COUNT(*) FILTER (WHERE Churn = 'Yes'))::DOUBLE / COUNT(*) AS churn_rate
FROM s WHERE level IS NOT NULL GROUP BY column_name, level
