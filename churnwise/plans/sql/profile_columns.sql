-- Position, name, type and non-null count of each subscriber column.
SELECT 1::BIGINT AS position, 'customerID' AS column_name, 'string' AS data_type, COUNT(customerID)::BIGINT AS non_null FROM subscribers
UNION ALL
SELECT 2::BIGINT AS position, 'gender' AS column_name, 'string' AS data_type, COUNT(gender)::BIGINT AS non_null FROM subscribers
UNION ALL
SELECT 3::BIGINT AS position, 'SeniorCitizen' AS column_name, 'bigint' AS data_type, COUNT(SeniorCitizen)::BIGINT AS non_null FROM subscribers
UNION ALL
SELECT 4::BIGINT AS position, 'Partner' AS column_name, 'string' AS data_type, COUNT(Partner)::BIGINT AS non_null FROM subscribers
UNION ALL
SELECT 5::BIGINT AS position, 'Dependents' AS column_name, 'string' AS data_type, COUNT(Dependents)::BIGINT AS non_null FROM subscribers
UNION ALL
SELECT 6::BIGINT AS position, 'tenure' AS column_name, 'bigint' AS data_type, COUNT(tenure)::BIGINT AS non_null FROM subscribers
UNION ALL
SELECT 7::BIGINT AS position, 'PhoneService' AS column_name, 'string' AS data_type, COUNT(PhoneService)::BIGINT AS non_null FROM subscribers
UNION ALL
SELECT 8::BIGINT AS position, 'MultipleLines' AS column_name, 'string' AS data_type, COUNT(MultipleLines)::BIGINT AS non_null FROM subscribers
UNION ALL
SELECT 9::BIGINT AS position, 'InternetService' AS column_name, 'string' AS data_type, COUNT(InternetService)::BIGINT AS non_null FROM subscribers
UNION ALL
SELECT 10::BIGINT AS position, 'OnlineSecurity' AS column_name, 'string' AS data_type, COUNT(OnlineSecurity)::BIGINT AS non_null FROM subscribers
UNION ALL
SELECT 11::BIGINT AS position, 'OnlineBackup' AS column_name, 'string' AS data_type, COUNT(OnlineBackup)::BIGINT AS non_null FROM subscribers
UNION ALL
SELECT 12::BIGINT AS position, 'DeviceProtection' AS column_name, 'string' AS data_type, COUNT(DeviceProtection)::BIGINT AS non_null FROM subscribers
UNION ALL
SELECT 13::BIGINT AS position, 'TechSupport' AS column_name, 'string' AS data_type, COUNT(TechSupport)::BIGINT AS non_null FROM subscribers
UNION ALL
SELECT 14::BIGINT AS position, 'StreamingTV' AS column_name, 'string' AS data_type, COUNT(StreamingTV)::BIGINT AS non_null FROM subscribers
UNION ALL
SELECT 15::BIGINT AS position, 'StreamingMovies' AS column_name, 'string' AS data_type, COUNT(StreamingMovies)::BIGINT AS non_null FROM subscribers
UNION ALL
SELECT 16::BIGINT AS position, 'Contract' AS column_name, 'string' AS data_type, COUNT(Contract)::BIGINT AS non_null FROM subscribers
UNION ALL
SELECT 17::BIGINT AS position, 'PaperlessBilling' AS column_name, 'string' AS data_type, COUNT(PaperlessBilling)::BIGINT AS non_null FROM subscribers
UNION ALL
SELECT 18::BIGINT AS position, 'PaymentMethod' AS column_name, 'string' AS data_type, COUNT(PaymentMethod)::BIGINT AS non_null FROM subscribers
UNION ALL
SELECT 19::BIGINT AS position, 'MonthlyCharges' AS column_name, 'double' AS data_type, COUNT(MonthlyCharges)::BIGINT AS non_null FROM subscribers
UNION ALL
SELECT 20::BIGINT AS position, 'TotalCharges' AS column_name, 'string' AS data_type, COUNT(TotalCharges)::BIGINT AS non_null FROM subscribers
UNION ALL
SELECT 21::BIGINT AS position, 'Churn' AS column_name, 'string' AS data_type, COUNT(Churn)::BIGINT AS non_null FROM subscribers
