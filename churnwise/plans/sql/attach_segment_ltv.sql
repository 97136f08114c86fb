-- Each usable row with the LTV of its contract segment.
WITH kept AS (SELECT *, CASE WHEN regexp_matches(TotalCharges, '^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$') THEN CAST(regexp_extract(TotalCharges, '^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE) END AS total_charges, (CASE WHEN Churn = 'Yes' THEN 1 WHEN Churn = 'No' THEN 0 END)::DOUBLE AS ChurnFlag FROM subscribers WHERE (CASE WHEN regexp_matches(TotalCharges, '^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$') THEN CAST(regexp_extract(TotalCharges, '^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE) END) IS NOT NULL),
seg AS (
  SELECT Contract, CASE WHEN avg(ChurnFlag) > 0 THEN avg(MonthlyCharges) / avg(ChurnFlag) END AS ltv
  FROM kept WHERE Contract IS NOT NULL GROUP BY Contract
)
SELECT k.customerID, k.Contract, k.total_charges, s.ltv AS segment_LTV
FROM kept k LEFT JOIN seg s ON k.Contract = s.Contract
