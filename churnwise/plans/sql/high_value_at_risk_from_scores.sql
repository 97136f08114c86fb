-- Top-quartile-value subscribers whose latest lr-2024.10-bal score is above 0.6.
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
SELECT k.customerID, k.total_charges, k.MonthlyCharges, k.Contract, l.churn_probability, l.scored_at
FROM kept k JOIN latest l ON l.customerID = k.customerID, thr
WHERE k.total_charges >= thr.threshold AND l.churn_probability > 0.6
