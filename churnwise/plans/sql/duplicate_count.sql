-- Rows, distinct rows over all columns (null equal to null) and surplus copies.
WITH d AS (SELECT COUNT(*)::BIGINT AS distinct_rows FROM (SELECT DISTINCT * FROM subscribers)),
     t AS (SELECT COUNT(*)::BIGINT AS rows FROM subscribers)
SELECT t.rows, d.distinct_rows, (t.rows - d.distinct_rows)::BIGINT AS duplicates FROM t, d
