-- Per UTC month of change: changes, customers, churn transitions, inserts and deletions.
WITH c AS (SELECT DISTINCT change_id, customerID, op, changed_at, Churn FROM subscriber_changes),
p AS (
  SELECT *, LAG(Churn) OVER (PARTITION BY customerID ORDER BY changed_at, change_id) AS prev_churn FROM c
)
SELECT CAST(date_trunc('month', timezone('UTC', changed_at)) AS DATE) AS month,
       COUNT(*)::BIGINT AS changes, COUNT(DISTINCT customerID)::BIGINT AS customers,
       COUNT(*) FILTER (WHERE Churn = 'Yes' AND prev_churn = 'No')::BIGINT AS churn_transitions,
       COUNT(*) FILTER (WHERE op = 'INSERT')::BIGINT AS inserts,
       COUNT(*) FILTER (WHERE op = 'DELETE')::BIGINT AS deletions
FROM p GROUP BY 1
