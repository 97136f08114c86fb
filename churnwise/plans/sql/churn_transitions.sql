-- Changes with Churn exactly 'Yes' whose previous change of the customer has exactly 'No'.
WITH c AS (SELECT DISTINCT change_id, customerID, changed_at, Churn FROM subscriber_changes),
p AS (
  SELECT *, LAG(Churn) OVER w AS prev_churn, LAG(change_id) OVER w AS previous_change_id
  FROM c WINDOW w AS (PARTITION BY customerID ORDER BY changed_at, change_id)
)
SELECT customerID, change_id, changed_at, previous_change_id FROM p WHERE Churn = 'Yes' AND prev_churn = 'No'
