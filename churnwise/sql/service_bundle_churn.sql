WITH raw_input AS (SELECT * FROM subscribers),
-- include: dimension
, b AS (
    SELECT *,
        (CASE WHEN has_phone_service THEN '1' ELSE '0' END) || (CASE WHEN has_multiple_lines THEN '1' ELSE '0' END)
        || (CASE WHEN has_internet_service THEN '1' ELSE '0' END) || (CASE WHEN has_online_security THEN '1' ELSE '0' END)
        || (CASE WHEN has_online_backup THEN '1' ELSE '0' END) || (CASE WHEN has_device_protection THEN '1' ELSE '0' END)
        || (CASE WHEN has_tech_support THEN '1' ELSE '0' END) || (CASE WHEN has_streaming_tv THEN '1' ELSE '0' END)
        || (CASE WHEN has_streaming_movies THEN '1' ELSE '0' END) AS bundle
    FROM dim
),
agg AS (
    SELECT bundle, count(*) AS customers, count(*) FILTER (WHERE has_churned) AS churned,
           sum(CAST(monthly_charges * 100 AS HUGEINT)) AS cents, count(monthly_charges) AS mn
    FROM b GROUP BY bundle
)
SELECT bundle, customers, churned,
       CAST(CAST((2 * 10000 * CAST(churned AS HUGEINT) + customers) // (2 * customers) AS DECIMAL(38, 0)) * 0.01 AS DECIMAL(20, 2)) AS churn_rate_pct,
       CAST(CASE WHEN mn = 0 THEN NULL ELSE CAST((2 * cents + mn) // (2 * mn) AS DECIMAL(38, 0)) * 0.01 END AS DECIMAL(20, 2)) AS avg_monthly_charges
FROM agg
