-- Churn shares within each Contract value, as row percentages.
SELECT Contract, Churn, COUNT(*)::BIGINT AS customers,
       100.0::DOUBLE * COUNT(*) / SUM(COUNT(*)) OVER (PARTITION BY Contract) AS percent
FROM subscribers
WHERE Contract IS NOT NULL AND Churn IS NOT NULL
GROUP BY Contract, Churn
