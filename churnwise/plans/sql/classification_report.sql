-- Per-class precision, recall, F1, support plus accuracy, macro and weighted averages.
WITH lab AS (
  SELECT model_version, scored_at, churn_probability,
         CASE lower(observed_churn) WHEN 'yes' THEN 1 WHEN 'no' THEN 0 END AS label,
         CASE WHEN churn_probability > 0.5 THEN 1 ELSE 0 END AS pred
  FROM (SELECT DISTINCT ON (score_id) * FROM churn_scores)
  WHERE churn_probability IS NOT NULL AND observed_churn IS NOT NULL AND lower(observed_churn) IN ('yes', 'no')
),
c AS (
  SELECT model_version, COUNT(*) AS n,
    COUNT(*) FILTER (WHERE label = 1 AND pred = 1) AS tp, COUNT(*) FILTER (WHERE label = 0 AND pred = 1) AS fp,
    COUNT(*) FILTER (WHERE label = 0 AND pred = 0) AS tn, COUNT(*) FILTER (WHERE label = 1 AND pred = 0) AS fn
  FROM lab GROUP BY model_version
), k AS (
  SELECT model_version, n, tp + fn AS s1, tn + fp AS s0, (tp + tn)::DOUBLE / n AS acc,
    coalesce(tp::DOUBLE / nullif(tp + fp, 0), 0.0) AS p1, coalesce(tp::DOUBLE / nullif(tp + fn, 0), 0.0) AS r1,
    coalesce(2.0 * tp / nullif(2 * tp + fp + fn, 0), 0.0)::DOUBLE AS f1,
    coalesce(tn::DOUBLE / nullif(tn + fn, 0), 0.0) AS p0, coalesce(tn::DOUBLE / nullif(tn + fp, 0), 0.0) AS r0,
    coalesce(2.0 * tn / nullif(2 * tn + fn + fp, 0), 0.0)::DOUBLE AS f0
  FROM c
)
SELECT model_version, '0' AS entry, p0 AS precision, r0 AS recall, f0 AS f1, s0::BIGINT AS support FROM k
UNION ALL SELECT model_version, '1', p1, r1, f1, s1::BIGINT FROM k
UNION ALL SELECT model_version, 'accuracy', NULL, NULL, acc, n::BIGINT FROM k
UNION ALL SELECT model_version, 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, n::BIGINT FROM k
UNION ALL SELECT model_version, 'weighted avg', (p0 * s0 + p1 * s1) / n, (r0 * s0 + r1 * s1) / n,
                 (f0 * s0 + f1 * s1) / n, n::BIGINT FROM k
