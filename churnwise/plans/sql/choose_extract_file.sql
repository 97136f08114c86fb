-- The extract file to load: matches of the glob landing/subscriber_extracts/*/*.csv, names containing
-- 'extract' (case ignored) first, then the smallest path.
WITH p AS (SELECT DISTINCT file_path FROM extract_lines),
m AS (SELECT file_path FROM p WHERE regexp_matches(file_path, '^landing/subscriber_extracts/[^/]*/[^/]*\.csv$'))
SELECT file_path, (SELECT COUNT(*) FROM m)::BIGINT AS matched
FROM m
ORDER BY contains(lower(regexp_extract(file_path, '([^/]*)$', 1)), 'extract') DESC, file_path
LIMIT 1
