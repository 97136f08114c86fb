-- Percentage of rows per stored Churn value, nulls left out.
SELECT Churn, COUNT(*)::BIGINT AS customers,
       100.0::DOUBLE * COUNT(*) / SUM(COUNT(*)) OVER () AS percent
FROM subscribers
WHERE Churn IS NOT NULL
GROUP BY Churn
