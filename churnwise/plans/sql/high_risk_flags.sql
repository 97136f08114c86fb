-- Every distinct score flagged when its probability is strictly above 0.6.
SELECT score_id, customerID, model_version, churn_probability, coalesce(churn_probability > 0.6, FALSE) AS is_high_risk
FROM (SELECT DISTINCT ON (score_id) * FROM churn_scores)
