-- Strict and lenient 1/0 churn labels.
SELECT customerID, Churn,
       (CASE WHEN Churn = 'Yes' THEN 1 WHEN Churn = 'No' THEN 0 END)::BIGINT AS churn_strict,
       (CASE WHEN lower(Churn) = 'yes' THEN 1 ELSE 0 END)::BIGINT AS churn_lenient
FROM subscribers
