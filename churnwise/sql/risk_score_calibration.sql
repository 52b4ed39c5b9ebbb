WITH raw_input AS (SELECT * FROM subscribers),
-- include: dimension
, agg AS (
    SELECT churn_risk_score, any_value(churn_risk_label) AS churn_risk_label, count(*) AS customers,
           count(*) FILTER (WHERE has_churned) AS churned
    FROM dim GROUP BY churn_risk_score
),
cum AS (
    SELECT *, sum(customers) OVER (ORDER BY churn_risk_score DESC) AS at_or_above, sum(customers) OVER () AS everyone FROM agg
)
SELECT churn_risk_score, churn_risk_label, customers, churned,
       CAST(CAST((2 * 10000 * CAST(churned AS HUGEINT) + customers) // (2 * customers) AS DECIMAL(38, 0)) * 0.01 AS DECIMAL(20, 2)) AS churn_rate_pct,
       CAST(CAST((2 * 10000 * CAST(at_or_above AS HUGEINT) + everyone) // (2 * everyone) AS DECIMAL(38, 0)) * 0.01 AS DECIMAL(20, 2)) AS cumulative_share_pct
FROM cum
