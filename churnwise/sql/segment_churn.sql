WITH raw_input AS (SELECT * FROM subscribers),
-- include: dimension
, agg AS (
    SELECT
        CAST(contract_type AS VARCHAR) AS segment_value,
        count(*) AS total_customers,
        CAST(sum(CASE WHEN has_churned THEN 1 END) AS BIGINT) AS churned_customers
    FROM dim
    GROUP BY contract_type
)
SELECT
    segment_value,
    total_customers,
    churned_customers,
    CAST(CAST((2 * 10000 * CAST(churned_customers AS HUGEINT) + total_customers) // (2 * total_customers) AS DECIMAL(38, 0)) * 0.01 AS DECIMAL(20, 2)) AS churn_rate_pct
FROM agg
