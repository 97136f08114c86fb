-- Churn shares within each PaymentMethod value, as row percentages.
SELECT PaymentMethod, Churn, COUNT(*)::BIGINT AS customers,
       100.0::DOUBLE * COUNT(*) / SUM(COUNT(*)) OVER (PARTITION BY PaymentMethod) AS percent
FROM subscribers
WHERE PaymentMethod IS NOT NULL AND Churn IS NOT NULL
GROUP BY PaymentMethod, Churn
