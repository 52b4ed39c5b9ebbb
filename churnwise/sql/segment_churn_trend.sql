WITH
-- include: states
,
-- include: dimension raw=existing extra=month,
, pairs AS (
    SELECT month, 'contract_type' AS segment_dimension, CAST(contract_type AS VARCHAR) AS segment_value, has_churned FROM dim
    UNION ALL SELECT month, 'tenure_segment', CAST(tenure_segment AS VARCHAR), has_churned FROM dim
    UNION ALL SELECT month, 'internet_service_type', CAST(internet_service_type AS VARCHAR), has_churned FROM dim
    UNION ALL SELECT month, 'monthly_charges_tier', CAST(monthly_charges_tier AS VARCHAR), has_churned FROM dim
    UNION ALL SELECT month, 'payment_method', CAST(payment_method AS VARCHAR), has_churned FROM dim
    UNION ALL SELECT month, 'churn_risk_label', CAST(churn_risk_label AS VARCHAR), has_churned FROM dim
),
agg AS (
    SELECT month, segment_dimension, segment_value, count(*) AS total_customers,
           CAST(sum(CASE WHEN has_churned THEN 1 END) AS BIGINT) AS churned_customers
    FROM pairs GROUP BY month, segment_dimension, segment_value
)
SELECT month, segment_dimension, segment_value, total_customers, churned_customers,
       CAST(CAST((2 * 10000 * CAST(churned_customers AS HUGEINT) + total_customers) // (2 * total_customers) AS DECIMAL(38, 0)) * 0.01 AS DECIMAL(20, 2)) AS churn_rate_pct
FROM agg
