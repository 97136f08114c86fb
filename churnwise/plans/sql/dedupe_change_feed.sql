-- One row per distinct change_id.
SELECT DISTINCT ON (change_id) * FROM subscriber_changes
