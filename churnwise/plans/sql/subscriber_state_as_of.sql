-- Each customer's row at 2024-07-01 00:00 UTC by change time; deleted or unknown customers absent.
WITH c AS (SELECT DISTINCT * FROM subscriber_changes WHERE changed_at <= TIMESTAMPTZ '2024-07-01 00:00:00+00'),
last AS (
  SELECT * FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY customerID ORDER BY changed_at DESC, change_id DESC) AS rn FROM c
  ) WHERE rn = 1
)
SELECT customerID, gender, SeniorCitizen, Partner, Dependents, tenure, PhoneService, MultipleLines, InternetService, OnlineSecurity, OnlineBackup, DeviceProtection, TechSupport, StreamingTV, StreamingMovies, Contract, PaperlessBilling, PaymentMethod, MonthlyCharges, TotalCharges, Churn, change_id, changed_at FROM last WHERE op IN ('INSERT', 'UPDATE')
