-- Accuracy, precision, recall and F1 of each model version (zero denominators give 0).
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
)
SELECT model_version, n::BIGINT AS rows, (tp + tn)::DOUBLE / n AS accuracy,
       coalesce(tp::DOUBLE / nullif(tp + fp, 0), 0.0) AS precision,
       coalesce(tp::DOUBLE / nullif(tp + fn, 0), 0.0) AS recall,
       coalesce(2.0 * tp / nullif(2 * tp + fp + fn, 0), 0.0)::DOUBLE AS f1
FROM c
