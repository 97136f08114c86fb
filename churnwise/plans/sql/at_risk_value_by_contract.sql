-- Per contract: customers, scored, at risk, high value at risk, and segment LTV.
WITH sc AS (SELECT DISTINCT ON (score_id) * FROM churn_scores),
latest AS (
  SELECT * FROM (
    SELECT customerID, churn_probability, scored_at,
           ROW_NUMBER() OVER (PARTITION BY customerID ORDER BY scored_at DESC, score_id DESC) AS rn
    FROM sc WHERE model_version = 'lr-2024.10-bal' AND churn_probability IS NOT NULL
  ) WHERE rn = 1
),
kept AS (SELECT *, CASE WHEN regexp_matches(TotalCharges, '^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$') THEN CAST(regexp_extract(TotalCharges, '^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE) END AS total_charges FROM subscribers WHERE (CASE WHEN regexp_matches(TotalCharges, '^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$') THEN CAST(regexp_extract(TotalCharges, '^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE) END) IS NOT NULL),
thr AS (SELECT quantile_cont(total_charges, 0.75) AS threshold FROM kept)
SELECT k.Contract, COUNT(*)::BIGINT AS customers, COUNT(l.churn_probability)::BIGINT AS scored,
       COUNT(*) FILTER (WHERE l.churn_probability > 0.6)::BIGINT AS at_risk,
       COUNT(*) FILTER (WHERE l.churn_probability > 0.6 AND k.total_charges >= thr.threshold)::BIGINT AS high_value_at_risk,
       CASE WHEN avg(CASE k.Churn WHEN 'Yes' THEN 1.0 WHEN 'No' THEN 0.0 END) > 0
            THEN avg(k.MonthlyCharges) / avg(CASE k.Churn WHEN 'Yes' THEN 1.0 WHEN 'No' THEN 0.0 END) END AS segment_ltv
FROM kept k LEFT JOIN latest l ON l.customerID = k.customerID CROSS JOIN thr
WHERE k.Contract IS NOT NULL
GROUP BY k.Contract
