WITH
-- include: changes
, last_a AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY customerID ORDER BY changed_at DESC, change_id DESC) AS rn
        FROM changes WHERE changed_at < TIMESTAMPTZ '2025-01-01 00:00:00+00'
    ) WHERE rn = 1 AND op <> 'delete'
),
last_b AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY customerID ORDER BY changed_at DESC, change_id DESC) AS rn
        FROM changes WHERE changed_at < TIMESTAMPTZ '2026-01-01 00:00:00+00'
    ) WHERE rn = 1 AND op <> 'delete'
),
-- include: dimension raw=last_a sfx=_a
,
-- include: dimension raw=last_b sfx=_b
SELECT a.churn_risk_label AS from_label, b.churn_risk_label AS to_label, count(*) AS customers
FROM dim_a a JOIN dim_b b ON a.customer_id = b.customer_id
GROUP BY 1, 2
