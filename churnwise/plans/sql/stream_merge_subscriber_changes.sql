-- Each customer's latest change by (changed_at, change_id), when it is an insert or update.
WITH c AS (SELECT DISTINCT * FROM subscriber_changes),
last AS (
  SELECT * FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY customerID ORDER BY changed_at DESC, change_id DESC) AS rn FROM c
  ) WHERE rn = 1
)
SELECT customerID, gender, SeniorCitizen, Partner, Dependents, tenure, PhoneService, MultipleLines, InternetService, OnlineSecurity, OnlineBackup, DeviceProtection, TechSupport, StreamingTV, StreamingMovies, Contract, PaperlessBilling, PaymentMethod, MonthlyCharges, TotalCharges, Churn, change_id AS last_change_id, changed_at AS last_changed_at
FROM last WHERE op IN ('INSERT', 'UPDATE')
