-- The ten strongest features of each model version.
SELECT model_version, rank, feature, coefficient FROM (
  SELECT model_version, feature, coefficient,
         ROW_NUMBER() OVER (PARTITION BY model_version ORDER BY abs(coefficient) DESC, feature ASC)::BIGINT AS rank
  FROM score_weights WHERE feature <> '(intercept)'
) WHERE rank <= 10
