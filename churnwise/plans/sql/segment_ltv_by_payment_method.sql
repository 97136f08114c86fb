-- Customers, churn rate, ARPU and LTV per stored payment method.
WITH kept AS (SELECT *, (CASE WHEN Churn = 'Yes' THEN 1 WHEN Churn = 'No' THEN 0 END)::DOUBLE AS ChurnFlag
              FROM subscribers WHERE (CASE WHEN regexp_matches(TotalCharges, '^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$') THEN CAST(regexp_extract(TotalCharges, '^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE) END) IS NOT NULL)
SELECT PaymentMethod, COUNT(ChurnFlag)::BIGINT AS customers, avg(ChurnFlag) AS churn_rate, avg(MonthlyCharges) AS arpu,
       CASE WHEN avg(ChurnFlag) > 0 THEN avg(MonthlyCharges) / avg(ChurnFlag) END AS ltv_estimated
FROM kept WHERE PaymentMethod IS NOT NULL GROUP BY PaymentMethod
