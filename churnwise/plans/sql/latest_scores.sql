-- Latest non-null score of each (customer, model version) and the number of its scores.
WITH s AS (SELECT DISTINCT ON (score_id) * FROM churn_scores WHERE churn_probability IS NOT NULL),
r AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY customerID, model_version ORDER BY scored_at DESC, score_id DESC) AS rn,
         COUNT(*) OVER (PARTITION BY customerID, model_version) AS scores
  FROM s
)
SELECT customerID, model_version, score_id, scored_at, churn_probability, scores::BIGINT AS scores FROM r WHERE rn = 1
