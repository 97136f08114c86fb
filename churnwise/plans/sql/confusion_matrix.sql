-- Actual x predicted counts per model version, all four cells.
WITH lab AS (
  SELECT model_version, scored_at, churn_probability,
         CASE lower(observed_churn) WHEN 'yes' THEN 1 WHEN 'no' THEN 0 END AS label,
         CASE WHEN churn_probability > 0.5 THEN 1 ELSE 0 END AS pred
  FROM (SELECT DISTINCT ON (score_id) * FROM churn_scores)
  WHERE churn_probability IS NOT NULL AND observed_churn IS NOT NULL AND lower(observed_churn) IN ('yes', 'no')
),
m AS (SELECT DISTINCT model_version FROM lab),
g AS (SELECT * FROM (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) v(actual, predicted)),
c AS (SELECT model_version, label AS actual, pred AS predicted, COUNT(*) AS n FROM lab GROUP BY ALL)
SELECT m.model_version, g.actual::BIGINT AS actual, g.predicted::BIGINT AS predicted, coalesce(c.n, 0)::BIGINT AS rows
FROM m CROSS JOIN g LEFT JOIN c ON c.model_version = m.model_version AND c.actual = g.actual AND c.predicted = g.predicted
