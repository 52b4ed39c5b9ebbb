WITH
-- include: states
, firsts AS (
    SELECT customerID, op, changed_at, row_number() OVER (PARTITION BY customerID ORDER BY changed_at, change_id) AS rn
    FROM (SELECT * EXCLUDE (dn) FROM (
        SELECT *, row_number() OVER (PARTITION BY change_id ORDER BY received_at) AS dn FROM subscriber_changes
    ) WHERE dn = 1)
),
cohort AS (
    SELECT customerID, CAST(date_trunc('month', changed_at AT TIME ZONE 'UTC') AS DATE) AS cohort_month
    FROM firsts WHERE rn = 1 AND op = 'insert'
),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM cohort GROUP BY cohort_month),
act AS (
    SELECT c.cohort_month, s.month, count(*) AS active_customers
    FROM cohort c JOIN states s ON s.customerID = c.customerID
    WHERE s.op <> 'delete' AND NOT coalesce(lower(trim(s.Churn, ' ')) = 'yes', false)
    GROUP BY c.cohort_month, s.month
)
SELECT z.cohort_month,
       CAST(date_diff('month', z.cohort_month, m.month) AS INTEGER) AS months_since_signup,
       z.cohort_size,
       coalesce(a.active_customers, 0) AS active_customers,
       CAST(CAST((2 * 10000 * CAST(coalesce(a.active_customers, 0) AS HUGEINT) + z.cohort_size) // (2 * z.cohort_size) AS DECIMAL(38, 0)) * 0.01 AS DECIMAL(20, 2)) AS retention_pct
FROM sizes z JOIN months m ON m.month >= z.cohort_month
LEFT JOIN act a ON a.cohort_month = z.cohort_month AND a.month = m.month
