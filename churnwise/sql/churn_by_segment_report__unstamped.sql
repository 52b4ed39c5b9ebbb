WITH raw_input AS (SELECT * FROM subscribers),
-- include: dimension
, pairs AS (
    SELECT 'contract_type' AS segment_dimension, CAST(contract_type AS VARCHAR) AS raw_value, * FROM dim
    UNION ALL SELECT 'tenure_segment', CAST(tenure_segment AS VARCHAR), * FROM dim
    UNION ALL SELECT 'internet_service_type', CAST(internet_service_type AS VARCHAR), * FROM dim
    UNION ALL SELECT 'monthly_charges_tier', CAST(monthly_charges_tier AS VARCHAR), * FROM dim
    UNION ALL SELECT 'payment_method', CAST(payment_method AS VARCHAR), * FROM dim
    UNION ALL SELECT 'churn_risk_label', CAST(churn_risk_label AS VARCHAR), * FROM dim
),
agg AS (
    SELECT
        segment_dimension,
        raw_value,
        count(*) AS total_customers,
        CAST(sum(CASE WHEN has_churned THEN 1 END) AS BIGINT) AS churned_customers,
        sum(CAST(monthly_charges * 100 AS HUGEINT)) AS charge_cents,
        count(monthly_charges) AS charge_n,
        sum(CAST(tenure_months AS HUGEINT)) AS tenure_sum,
        count(tenure_months) AS tenure_n,
        sum(CAST(total_services_subscribed AS HUGEINT)) AS services_sum,
        count(total_services_subscribed) AS services_n
    FROM pairs
    GROUP BY segment_dimension, raw_value
),
labelled AS (
    SELECT
        *,
        CASE WHEN segment_dimension = 'internet_service_type' AND raw_value IS NULL THEN 'none' ELSE raw_value END AS segment_value,
        (2 * 10000 * CAST(churned_customers AS HUGEINT) + total_customers) // (2 * total_customers) AS rate_h
    FROM agg
)
SELECT
    md5(segment_dimension || '-' || coalesce(segment_value, '_dbt_utils_surrogate_key_null_')) AS segment_sk,
    segment_dimension,
    segment_value,
    total_customers,
    churned_customers,
    total_customers - churned_customers AS retained_customers,
    CAST(CAST(rate_h AS DECIMAL(38, 0)) * 0.01 AS DECIMAL(20, 2)) AS churn_rate_pct,
    CAST(CAST(10000 - rate_h AS DECIMAL(38, 0)) * 0.01 AS DECIMAL(20, 2)) AS retention_rate_pct,
    CAST(CASE WHEN charge_n = 0 THEN NULL ELSE CAST(sign(charge_cents) * ((2 * abs(charge_cents) + charge_n) // (2 * charge_n)) AS DECIMAL(38, 0)) * 0.01 END AS DECIMAL(20, 2)) AS avg_monthly_charges,
    CAST(CASE WHEN tenure_n = 0 THEN NULL ELSE CAST(sign(tenure_sum) * ((2 * 10 * abs(tenure_sum) + tenure_n) // (2 * tenure_n)) AS DECIMAL(38, 0)) * 0.1 END AS DECIMAL(20, 1)) AS avg_tenure_months,
    CAST(CASE WHEN services_n = 0 THEN NULL ELSE CAST(((2 * 100 * services_sum + services_n) // (2 * services_n)) AS DECIMAL(38, 0)) * 0.01 END AS DECIMAL(20, 2)) AS avg_services
FROM labelled
