-- Per model version and UTC month: scores, mean probability, high-risk share, observed churn rate.
WITH s AS (SELECT DISTINCT ON (score_id) * FROM churn_scores WHERE churn_probability IS NOT NULL)
SELECT model_version, CAST(date_trunc('month', timezone('UTC', scored_at)) AS DATE) AS month,
       COUNT(*)::BIGINT AS scores, avg(churn_probability) AS mean_probability,
       avg(CASE WHEN churn_probability > 0.6 THEN 1.0 ELSE 0.0 END)::DOUBLE AS high_risk_share,
       COUNT(*) FILTER (WHERE lower(observed_churn) IN ('yes', 'no'))::BIGINT AS labelled,
       (COUNT(*) FILTER (WHERE lower(observed_churn) = 'yes'))::DOUBLE
         / nullif(COUNT(*) FILTER (WHERE lower(observed_churn) IN ('yes', 'no')), 0) AS observed_churn_rate
FROM s GROUP BY 1, 2
