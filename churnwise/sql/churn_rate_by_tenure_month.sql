WITH raw_input AS (SELECT * FROM subscribers),
-- include: dimension
, agg AS (SELECT tenure_months, count(*) AS customers, count(*) FILTER (WHERE has_churned) AS churned FROM dim GROUP BY tenure_months)
SELECT tenure_months, customers, churned,
       CAST(CAST((2 * 10000 * CAST(churned AS HUGEINT) + customers) // (2 * customers) AS DECIMAL(38, 0)) * 0.01 AS DECIMAL(20, 2)) AS churn_rate_pct
FROM agg
