WITH raw_input AS (SELECT * FROM subscribers),
-- include: dimension
, agg AS (
    SELECT CAST(grouping(contract_type, tenure_segment, churn_risk_label) AS INTEGER) AS level,
           contract_type, tenure_segment, churn_risk_label,
           count(*) AS customers, count(*) FILTER (WHERE has_churned) AS churned
    FROM dim GROUP BY CUBE (contract_type, tenure_segment, churn_risk_label)
)
SELECT level, contract_type, tenure_segment, churn_risk_label, customers, churned,
       CAST(CAST((2 * 10000 * CAST(churned AS HUGEINT) + customers) // (2 * customers) AS DECIMAL(38, 0)) * 0.01 AS DECIMAL(20, 2)) AS churn_rate_pct
FROM agg
