SELECT * FROM (
    SELECT customerID, gender, SeniorCitizen, Partner, Dependents, tenure, PhoneService, MultipleLines, InternetService, OnlineSecurity, OnlineBackup, DeviceProtection, TechSupport, StreamingTV, StreamingMovies, Contract, PaperlessBilling, PaymentMethod, MonthlyCharges, TotalCharges, Churn,
           concat_ws(',',
               CASE WHEN SeniorCitizen IS NULL THEN 'SeniorCitizen' END,
               CASE WHEN tenure IS NULL THEN 'tenure' END,
               CASE WHEN MonthlyCharges IS NULL THEN 'MonthlyCharges' END,
               CASE WHEN TotalCharges IS NULL OR NOT regexp_full_match(TotalCharges,
                   '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN 'TotalCharges' END,
               CASE WHEN Churn IS NULL OR Churn NOT IN ('Yes', 'No') THEN 'Churn' END) AS reasons
    FROM subscribers)
WHERE reasons <> ''
