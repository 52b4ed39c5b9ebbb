WITH raw_input AS (SELECT * FROM subscribers),
-- include: dimension
, agg AS (
    SELECT contract_type, internet_service_type, count(*) AS customers, count(*) FILTER (WHERE has_churned) AS churned,
           coalesce(sum(monthly_charges) FILTER (WHERE NOT has_churned), 0) AS mrr
    FROM dim GROUP BY contract_type, internet_service_type
)
SELECT contract_type, internet_service_type, customers, churned,
       CAST(CAST((2 * 10000 * CAST(churned AS HUGEINT) + customers) // (2 * customers) AS DECIMAL(38, 0)) * 0.01 AS DECIMAL(20, 2)) AS churn_rate_pct,
       CAST(mrr AS DECIMAL(20, 2)) AS mrr
FROM agg
