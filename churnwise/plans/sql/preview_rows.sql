-- The first five rows by customerID, then every other column, nulls first.
SELECT ROW_NUMBER() OVER (ORDER BY customerID ASC NULLS FIRST, gender ASC NULLS FIRST, SeniorCitizen ASC NULLS FIRST, Partner ASC NULLS FIRST, Dependents ASC NULLS FIRST, tenure ASC NULLS FIRST, PhoneService ASC NULLS FIRST, MultipleLines ASC NULLS FIRST, InternetService ASC NULLS FIRST, OnlineSecurity ASC NULLS FIRST, OnlineBackup ASC NULLS FIRST, DeviceProtection ASC NULLS FIRST, TechSupport ASC NULLS FIRST, StreamingTV ASC NULLS FIRST, StreamingMovies ASC NULLS FIRST, Contract ASC NULLS FIRST, PaperlessBilling ASC NULLS FIRST, PaymentMethod ASC NULLS FIRST, MonthlyCharges ASC NULLS FIRST, TotalCharges ASC NULLS FIRST, Churn ASC NULLS FIRST)::BIGINT AS position, *
FROM subscribers
ORDER BY customerID ASC NULLS FIRST, gender ASC NULLS FIRST, SeniorCitizen ASC NULLS FIRST, Partner ASC NULLS FIRST, Dependents ASC NULLS FIRST, tenure ASC NULLS FIRST, PhoneService ASC NULLS FIRST, MultipleLines ASC NULLS FIRST, InternetService ASC NULLS FIRST, OnlineSecurity ASC NULLS FIRST, OnlineBackup ASC NULLS FIRST, DeviceProtection ASC NULLS FIRST, TechSupport ASC NULLS FIRST, StreamingTV ASC NULLS FIRST, StreamingMovies ASC NULLS FIRST, Contract ASC NULLS FIRST, PaperlessBilling ASC NULLS FIRST, PaymentMethod ASC NULLS FIRST, MonthlyCharges ASC NULLS FIRST, TotalCharges ASC NULLS FIRST, Churn ASC NULLS FIRST
LIMIT 5
