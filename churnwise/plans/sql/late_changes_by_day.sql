-- Lateness of distinct changes per UTC ingestion date (late: more than one hour).
WITH c AS (SELECT DISTINCT change_id, changed_at, ingested_at FROM subscriber_changes),
l AS (SELECT CAST(timezone('UTC', ingested_at) AS DATE) AS ingest_date,
             epoch_us(ingested_at) - epoch_us(changed_at) AS lateness_us FROM c)
SELECT ingest_date, COUNT(*)::BIGINT AS changes,
       COUNT(*) FILTER (WHERE lateness_us > 3600000000)::BIGINT AS late,
       floor(max(lateness_us) / 1000000)::BIGINT AS max_lateness_seconds,
       (COUNT(*) FILTER (WHERE lateness_us > 3600000000))::DOUBLE / COUNT(*) AS late_share
FROM l GROUP BY ingest_date
