-- Nulls per column, and for TotalCharges the rows that are not a plain decimal after trimming.
SELECT 'customerID' AS column_name, COUNT(*) FILTER (WHERE customerID IS NULL)::BIGINT AS missing_raw, (COUNT(*) FILTER (WHERE customerID IS NULL))::BIGINT AS missing_after_coercion FROM subscribers
UNION ALL
SELECT 'gender' AS column_name, COUNT(*) FILTER (WHERE gender IS NULL)::BIGINT AS missing_raw, (COUNT(*) FILTER (WHERE gender IS NULL))::BIGINT AS missing_after_coercion FROM subscribers
UNION ALL
SELECT 'SeniorCitizen' AS column_name, COUNT(*) FILTER (WHERE SeniorCitizen IS NULL)::BIGINT AS missing_raw, (COUNT(*) FILTER (WHERE SeniorCitizen IS NULL))::BIGINT AS missing_after_coercion FROM subscribers
UNION ALL
SELECT 'Partner' AS column_name, COUNT(*) FILTER (WHERE Partner IS NULL)::BIGINT AS missing_raw, (COUNT(*) FILTER (WHERE Partner IS NULL))::BIGINT AS missing_after_coercion FROM subscribers
UNION ALL
SELECT 'Dependents' AS column_name, COUNT(*) FILTER (WHERE Dependents IS NULL)::BIGINT AS missing_raw, (COUNT(*) FILTER (WHERE Dependents IS NULL))::BIGINT AS missing_after_coercion FROM subscribers
UNION ALL
SELECT 'tenure' AS column_name, COUNT(*) FILTER (WHERE tenure IS NULL)::BIGINT AS missing_raw, (COUNT(*) FILTER (WHERE tenure IS NULL))::BIGINT AS missing_after_coercion FROM subscribers
UNION ALL
SELECT 'PhoneService' AS column_name, COUNT(*) FILTER (WHERE PhoneService IS NULL)::BIGINT AS missing_raw, (COUNT(*) FILTER (WHERE PhoneService IS NULL))::BIGINT AS missing_after_coercion FROM subscribers
UNION ALL
SELECT 'MultipleLines' AS column_name, COUNT(*) FILTER (WHERE MultipleLines IS NULL)::BIGINT AS missing_raw, (COUNT(*) FILTER (WHERE MultipleLines IS NULL))::BIGINT AS missing_after_coercion FROM subscribers
UNION ALL
SELECT 'InternetService' AS column_name, COUNT(*) FILTER (WHERE InternetService IS NULL)::BIGINT AS missing_raw, (COUNT(*) FILTER (WHERE InternetService IS NULL))::BIGINT AS missing_after_coercion FROM subscribers
UNION ALL
SELECT 'OnlineSecurity' AS column_name, COUNT(*) FILTER (WHERE OnlineSecurity IS NULL)::BIGINT AS missing_raw, (COUNT(*) FILTER (WHERE OnlineSecurity IS NULL))::BIGINT AS missing_after_coercion FROM subscribers
UNION ALL
SELECT 'OnlineBackup' AS column_name, COUNT(*) FILTER (WHERE OnlineBackup IS NULL)::BIGINT AS missing_raw, (COUNT(*) FILTER (WHERE OnlineBackup IS NULL))::BIGINT AS missing_after_coercion FROM subscribers
UNION ALL
SELECT 'DeviceProtection' AS column_name, COUNT(*) FILTER (WHERE DeviceProtection IS NULL)::BIGINT AS missing_raw, (COUNT(*) FILTER (WHERE DeviceProtection IS NULL))::BIGINT AS missing_after_coercion FROM subscribers
UNION ALL
SELECT 'TechSupport' AS column_name, COUNT(*) FILTER (WHERE TechSupport IS NULL)::BIGINT AS missing_raw, (COUNT(*) FILTER (WHERE TechSupport IS NULL))::BIGINT AS missing_after_coercion FROM subscribers
UNION ALL
SELECT 'StreamingTV' AS column_name, COUNT(*) FILTER (WHERE StreamingTV IS NULL)::BIGINT AS missing_raw, (COUNT(*) FILTER (WHERE StreamingTV IS NULL))::BIGINT AS missing_after_coercion FROM subscribers
UNION ALL
SELECT 'StreamingMovies' AS column_name, COUNT(*) FILTER (WHERE StreamingMovies IS NULL)::BIGINT AS missing_raw, (COUNT(*) FILTER (WHERE StreamingMovies IS NULL))::BIGINT AS missing_after_coercion FROM subscribers
UNION ALL
SELECT 'Contract' AS column_name, COUNT(*) FILTER (WHERE Contract IS NULL)::BIGINT AS missing_raw, (COUNT(*) FILTER (WHERE Contract IS NULL))::BIGINT AS missing_after_coercion FROM subscribers
UNION ALL
SELECT 'PaperlessBilling' AS column_name, COUNT(*) FILTER (WHERE PaperlessBilling IS NULL)::BIGINT AS missing_raw, (COUNT(*) FILTER (WHERE PaperlessBilling IS NULL))::BIGINT AS missing_after_coercion FROM subscribers
UNION ALL
SELECT 'PaymentMethod' AS column_name, COUNT(*) FILTER (WHERE PaymentMethod IS NULL)::BIGINT AS missing_raw, (COUNT(*) FILTER (WHERE PaymentMethod IS NULL))::BIGINT AS missing_after_coercion FROM subscribers
UNION ALL
SELECT 'MonthlyCharges' AS column_name, COUNT(*) FILTER (WHERE MonthlyCharges IS NULL)::BIGINT AS missing_raw, (COUNT(*) FILTER (WHERE MonthlyCharges IS NULL))::BIGINT AS missing_after_coercion FROM subscribers
UNION ALL
SELECT 'TotalCharges' AS column_name, COUNT(*) FILTER (WHERE TotalCharges IS NULL)::BIGINT AS missing_raw, (COUNT(*) FILTER (WHERE (CASE WHEN regexp_matches(TotalCharges, '^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$') THEN CAST(regexp_extract(TotalCharges, '^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE) END) IS NULL))::BIGINT AS missing_after_coercion FROM subscribers
UNION ALL
SELECT 'Churn' AS column_name, COUNT(*) FILTER (WHERE Churn IS NULL)::BIGINT AS missing_raw, (COUNT(*) FILTER (WHERE Churn IS NULL))::BIGINT AS missing_after_coercion FROM subscribers
