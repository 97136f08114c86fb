-- Each model's features ranked by |coefficient|, ties by feature name.
SELECT model_version, feature, coefficient, abs(coefficient) AS abs_coeff,
       ROW_NUMBER() OVER (PARTITION BY model_version ORDER BY abs(coefficient) DESC, feature ASC)::BIGINT AS rank
FROM score_weights WHERE feature <> '(intercept)'
