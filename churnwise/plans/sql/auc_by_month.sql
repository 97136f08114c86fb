-- Exact ROC AUC per model version and UTC month of scoring.
WITH lab AS (
  SELECT model_version, scored_at, churn_probability,
         CASE lower(observed_churn) WHEN 'yes' THEN 1 WHEN 'no' THEN 0 END AS label,
         CASE WHEN churn_probability > 0.5 THEN 1 ELSE 0 END AS pred
  FROM (SELECT DISTINCT ON (score_id) * FROM churn_scores)
  WHERE churn_probability IS NOT NULL AND observed_churn IS NOT NULL AND lower(observed_churn) IN ('yes', 'no')
),
lab2 AS (SELECT struct_pack(v := model_version, m := CAST(date_trunc('month', timezone('UTC', scored_at)) AS DATE)) AS g, * FROM lab),
d AS (
  SELECT g, churn_probability AS s, COUNT(*) FILTER (WHERE label = 1) AS pos, COUNT(*) FILTER (WHERE label = 0) AS neg
  FROM lab2 GROUP BY g, churn_probability
), r AS (
  SELECT *, SUM(neg) OVER (PARTITION BY g ORDER BY s ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS below FROM d
), a AS (
  SELECT g, SUM(pos) AS P, SUM(neg) AS N, SUM(pos * (coalesce(below, 0) + neg / 2.0)) AS num FROM r GROUP BY g
)
SELECT g.v AS model_version, g.m AS month, P::BIGINT AS positives, N::BIGINT AS negatives,
       CASE WHEN P > 0 AND N > 0 THEN num / (P::DOUBLE * N) END AS auc
FROM a
