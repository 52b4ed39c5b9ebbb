WITH raw_input AS (SELECT * FROM subscribers),
-- include: dimension
, long AS (
    SELECT has_churned, monthly_charges, 'phone_service' AS service_name, CAST(has_phone_service AS INTEGER) AS f FROM dim
    UNION ALL SELECT has_churned, monthly_charges, 'multiple_lines', CAST(has_multiple_lines AS INTEGER) FROM dim
    UNION ALL SELECT has_churned, monthly_charges, 'internet_service', CAST(has_internet_service AS INTEGER) FROM dim
    UNION ALL SELECT has_churned, monthly_charges, 'online_security', coalesce(CAST(has_online_security AS INTEGER), 0) FROM dim
    UNION ALL SELECT has_churned, monthly_charges, 'online_backup', coalesce(CAST(has_online_backup AS INTEGER), 0) FROM dim
    UNION ALL SELECT has_churned, monthly_charges, 'device_protection', coalesce(CAST(has_device_protection AS INTEGER), 0) FROM dim
    UNION ALL SELECT has_churned, monthly_charges, 'tech_support', coalesce(CAST(has_tech_support AS INTEGER), 0) FROM dim
    UNION ALL SELECT has_churned, monthly_charges, 'streaming_tv', coalesce(CAST(has_streaming_tv AS INTEGER), 0) FROM dim
    UNION ALL SELECT has_churned, monthly_charges, 'streaming_movies', coalesce(CAST(has_streaming_movies AS INTEGER), 0) FROM dim
),
agg AS (
    SELECT
        service_name,
        count(*) AS total_customers,
        count(*) FILTER (WHERE f = 1) AS w_n,
        count(*) FILTER (WHERE f = 1 AND has_churned) AS w_c,
        count(*) FILTER (WHERE f = 0) AS o_n,
        count(*) FILTER (WHERE f = 0 AND has_churned) AS o_c,
        sum(CAST(monthly_charges * 100 AS HUGEINT)) FILTER (WHERE f = 1) AS w_cents,
        count(monthly_charges) FILTER (WHERE f = 1) AS w_mn,
        sum(CAST(monthly_charges * 100 AS HUGEINT)) FILTER (WHERE f = 0) AS o_cents,
        count(monthly_charges) FILTER (WHERE f = 0) AS o_mn
    FROM long
    GROUP BY service_name
),
rates AS (
    SELECT
        *,
        (2 * 10000 * CAST(w_n AS HUGEINT) + total_customers) // (2 * total_customers) AS adopt_h,
        CASE WHEN w_n = 0 THEN NULL ELSE (2 * 10000 * CAST(w_c AS HUGEINT) + w_n) // (2 * w_n) END AS w_h,
        CASE WHEN o_n = 0 THEN NULL ELSE (2 * 10000 * CAST(o_c AS HUGEINT) + o_n) // (2 * o_n) END AS o_h
    FROM agg
)
SELECT
    service_name,
    total_customers,
    w_n AS customers_with_service,
    CAST(CAST(adopt_h AS DECIMAL(38, 0)) * 0.01 AS DECIMAL(20, 2)) AS adoption_rate_pct,
    CAST(CAST(w_h AS DECIMAL(38, 0)) * 0.01 AS DECIMAL(20, 2)) AS churn_rate_with_service_pct,
    CAST(CAST(o_h AS DECIMAL(38, 0)) * 0.01 AS DECIMAL(20, 2)) AS churn_rate_without_service_pct,
    CAST(CAST(w_h - o_h AS DECIMAL(38, 0)) * 0.01 AS DECIMAL(20, 2)) AS churn_rate_delta_pct,
    CAST(CASE WHEN w_mn = 0 THEN NULL ELSE CAST((2 * w_cents + w_mn) // (2 * w_mn) AS DECIMAL(38, 0)) * 0.01 END AS DECIMAL(20, 2)) AS avg_monthly_charges_with_service,
    CAST(CASE WHEN o_mn = 0 THEN NULL ELSE CAST((2 * o_cents + o_mn) // (2 * o_mn) AS DECIMAL(38, 0)) * 0.01 END AS DECIMAL(20, 2)) AS avg_monthly_charges_without_service
FROM rates
