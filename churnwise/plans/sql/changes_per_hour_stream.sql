-- Distinct changes and customers per UTC hour of change time and operation.
WITH c AS (SELECT DISTINCT change_id, customerID, op, changed_at FROM subscriber_changes)
SELECT date_trunc('hour', timezone('UTC', changed_at)) AS window_start, op,
       COUNT(*)::BIGINT AS changes, COUNT(DISTINCT customerID)::BIGINT AS customers
FROM c GROUP BY 1, 2
