WITH raw_input AS (SELECT * FROM subscribers),
-- include: dimension
SELECT contract_at_churn, tenure_segment_at_churn, count(*) AS churn_events,
       CAST(sum(monthly_revenue_lost) AS DECIMAL(20, 2)) AS monthly_revenue_lost,
       CAST(sum(estimated_contract_revenue_lost) AS DECIMAL(20, 2)) AS contract_revenue_lost,
       CAST(sum(lifetime_revenue) AS DECIMAL(20, 2)) AS lifetime_revenue
FROM fact GROUP BY contract_at_churn, tenure_segment_at_churn
