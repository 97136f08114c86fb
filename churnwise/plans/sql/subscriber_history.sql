WITH changes AS (
    SELECT DISTINCT ON (change_id) * FROM subscriber_changes
), ordered AS (
    SELECT *, lead(changed_at) OVER w AS valid_to,
           count(*) FILTER (WHERE op IN ('INSERT', 'UPDATE')) OVER (w ROWS UNBOUNDED PRECEDING) AS version
    FROM changes
    WINDOW w AS (PARTITION BY customerID ORDER BY changed_at, change_id)
)
SELECT customerID, gender, SeniorCitizen, Partner, Dependents, tenure, PhoneService, MultipleLines, InternetService, OnlineSecurity, OnlineBackup, DeviceProtection, TechSupport, StreamingTV, StreamingMovies, Contract, PaperlessBilling, PaymentMethod, MonthlyCharges, TotalCharges, Churn,
       change_id, version, changed_at AS valid_from, valid_to, valid_to IS NULL AS is_current
FROM ordered
WHERE op IN ('INSERT', 'UPDATE')
