WITH
-- include: states
, active AS (
    SELECT month, count(*) AS active_customers, sum(MonthlyCharges) AS mrr
    FROM existing WHERE NOT coalesce(lower(trim(Churn, ' ')) = 'yes', false) GROUP BY month
)
SELECT m.month, coalesce(a.active_customers, 0) AS active_customers, CAST(coalesce(a.mrr, 0) AS DECIMAL(20, 2)) AS mrr
FROM months m LEFT JOIN active a USING (month)
