-- Rows and balancing weight n / (2 n_label) after median fill and de-duplication; lenient label.
WITH filled AS (
  SELECT * REPLACE (coalesce(CASE WHEN regexp_matches(TotalCharges, '^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$') THEN CAST(regexp_extract(TotalCharges, '^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE) END, (SELECT median(CASE WHEN regexp_matches(TotalCharges, '^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$') THEN CAST(regexp_extract(TotalCharges, '^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE) END) FROM subscribers)) AS TotalCharges) FROM subscribers
), d AS (SELECT DISTINCT * FROM filled),
l AS (SELECT CASE WHEN lower(Churn) = 'yes' THEN 1 ELSE 0 END AS label FROM d),
c AS (SELECT label, COUNT(*) AS n FROM l GROUP BY label)
SELECT label::BIGINT AS label, n::BIGINT AS rows, (SELECT SUM(n) FROM c)::DOUBLE / (2 * n) AS weight FROM c
