-- ROC points per model version by descending threshold, collinear ones between the first and last removed, then (0, 0) in front.
WITH lab AS (
  SELECT model_version, scored_at, churn_probability,
         CASE lower(observed_churn) WHEN 'yes' THEN 1 WHEN 'no' THEN 0 END AS label,
         CASE WHEN churn_probability > 0.5 THEN 1 ELSE 0 END AS pred
  FROM (SELECT DISTINCT ON (score_id) * FROM churn_scores)
  WHERE churn_probability IS NOT NULL AND observed_churn IS NOT NULL AND lower(observed_churn) IN ('yes', 'no')
),
d AS (
  SELECT model_version, churn_probability AS t, COUNT(*) FILTER (WHERE label = 1) AS pos,
         COUNT(*) FILTER (WHERE label = 0) AS neg
  FROM lab GROUP BY ALL
), c AS (
  SELECT model_version, t,
         SUM(neg) OVER (PARTITION BY model_version ORDER BY t DESC) AS fp,
         SUM(pos) OVER (PARTITION BY model_version ORDER BY t DESC) AS tp,
         ROW_NUMBER() OVER (PARTITION BY model_version ORDER BY t DESC) AS i
  FROM d
), tot AS (SELECT model_version, SUM(pos) AS P, SUM(neg) AS N, COUNT(*) AS last FROM d GROUP BY 1),
n AS (
  SELECT p.*, LAG(fp) OVER w AS fp0, LEAD(fp) OVER w AS fp2, LAG(tp) OVER w AS tp0, LEAD(tp) OVER w AS tp2
  FROM c p WINDOW w AS (PARTITION BY model_version ORDER BY i)
), k AS (
  SELECT n.*, tot.P, tot.N FROM n JOIN tot USING (model_version)
  WHERE i = 1 OR i = tot.last OR fp0 - 2 * fp + fp2 <> 0 OR tp0 - 2 * tp + tp2 <> 0
)
SELECT model_version, ROW_NUMBER() OVER (PARTITION BY model_version ORDER BY i) AS point,
       t AS threshold, CASE WHEN N > 0 THEN fp::DOUBLE / N END AS fpr, CASE WHEN P > 0 THEN tp::DOUBLE / P END AS tpr
FROM k
UNION ALL
SELECT model_version, 0, NULL, CASE WHEN N > 0 THEN 0 END, CASE WHEN P > 0 THEN 0 END FROM tot
