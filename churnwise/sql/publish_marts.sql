WITH raw_input AS (SELECT * FROM subscribers),
-- include: dimension
, segs AS (
    SELECT DISTINCT 'contract_type' AS d, CAST(contract_type AS VARCHAR) AS v FROM dim
    UNION ALL SELECT DISTINCT 'tenure_segment', CAST(tenure_segment AS VARCHAR) FROM dim
    UNION ALL SELECT DISTINCT 'internet_service_type', CAST(internet_service_type AS VARCHAR) FROM dim
    UNION ALL SELECT DISTINCT 'monthly_charges_tier', CAST(monthly_charges_tier AS VARCHAR) FROM dim
    UNION ALL SELECT DISTINCT 'payment_method', CAST(payment_method AS VARCHAR) FROM dim
    UNION ALL SELECT DISTINCT 'churn_risk_label', CAST(churn_risk_label AS VARCHAR) FROM dim
)
SELECT 'stg_customers' AS relation, 'analytics_staging' AS database_name, 'view' AS kind, (SELECT count(*) FROM staged) AS row_count
UNION ALL SELECT 'int_customers_enriched', 'analytics_intermediate', 'view', (SELECT count(*) FROM enriched)
UNION ALL SELECT 'dim_customers', 'analytics_marts', 'table', (SELECT count(*) FROM dim)
UNION ALL SELECT 'fct_churn_events', 'analytics_marts', 'table', (SELECT count(*) FROM fact)
UNION ALL SELECT 'agg_churn_by_segment', 'analytics_marts', 'table', (SELECT count(*) FROM segs)
UNION ALL SELECT 'agg_service_adoption', 'analytics_marts', 'table', CAST(9 AS BIGINT)
UNION ALL SELECT 'agg_revenue_summary', 'analytics_marts', 'table', CAST(1 AS BIGINT)
