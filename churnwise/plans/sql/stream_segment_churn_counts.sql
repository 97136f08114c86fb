-- Customers, churned and churn rate per contract over each customer's latest non-delete change.
WITH c AS (SELECT DISTINCT * FROM subscriber_changes),
last AS (
  SELECT * FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY customerID ORDER BY changed_at DESC, change_id DESC) AS rn FROM c
  ) WHERE rn = 1
)
SELECT Contract, COUNT(*)::BIGINT AS customers, COUNT(*) FILTER (WHERE Churn = 'Yes')::BIGINT AS churned,
       (COUNT(*) FILTER (WHERE Churn = 'Yes'))::DOUBLE / COUNT(*) AS churn_rate
FROM last WHERE op IN ('INSERT', 'UPDATE') GROUP BY Contract
