-- Row and column counts of the subscriber table.
SELECT COUNT(*)::BIGINT AS rows, 21::BIGINT AS columns FROM subscribers
