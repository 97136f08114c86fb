-- Snapshot rows of unchanged customers plus each changed customer's last insert/update image.
WITH c AS (SELECT DISTINCT * FROM subscriber_changes),
last AS (
  SELECT * FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY customerID ORDER BY changed_at DESC, change_id DESC) AS rn FROM c
  ) WHERE rn = 1
)
SELECT s.* FROM subscribers s WHERE NOT EXISTS (SELECT 1 FROM last l WHERE l.customerID = s.customerID)
UNION ALL
SELECT customerID, gender, SeniorCitizen, Partner, Dependents, tenure, PhoneService, MultipleLines, InternetService, OnlineSecurity, OnlineBackup, DeviceProtection, TechSupport, StreamingTV, StreamingMovies, Contract, PaperlessBilling, PaymentMethod, MonthlyCharges, TotalCharges, Churn FROM last WHERE op IN ('INSERT', 'UPDATE')
