WITH counts AS (
    SELECT Contract, tenure, count(*) AS n, count(*) FILTER (WHERE Churn = 'Yes') AS churned
    FROM subscribers
    WHERE tenure IS NOT NULL AND Contract IS NOT NULL AND Churn IN ('Yes', 'No')
    GROUP BY Contract, tenure
), exposed AS (
    SELECT a.Contract, a.tenure, a.churned, sum(b.n)::BIGINT AS at_risk
    FROM counts a JOIN counts b ON a.Contract = b.Contract AND b.tenure >= a.tenure
    GROUP BY ALL
)
SELECT a.Contract, a.tenure, a.at_risk, a.churned, product(1 - b.churned / b.at_risk) AS survival
FROM exposed a JOIN exposed b ON a.Contract = b.Contract AND b.tenure <= a.tenure
GROUP BY ALL
