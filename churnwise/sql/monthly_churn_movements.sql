WITH
-- include: changes
, span AS (
    SELECT CAST(date_trunc('month', min(changed_at AT TIME ZONE 'UTC')) AS DATE) AS m0,
           CAST(date_trunc('month', max(changed_at AT TIME ZONE 'UTC')) AS DATE) AS m1
    FROM subscriber_changes
),
months AS (
    SELECT CAST(unnest(generate_series(m0, m1, INTERVAL 1 MONTH)) AS DATE) AS month FROM span
),
ops AS (
    SELECT CAST(date_trunc('month', changed_at AT TIME ZONE 'UTC') AS DATE) AS month,
           count(*) FILTER (WHERE op = 'insert') AS signups,
           count(*) FILTER (WHERE op = 'delete') AS deletes
    FROM changes GROUP BY 1
),
ch AS (
    SELECT CAST(date_trunc('month', churned_at AT TIME ZONE 'UTC') AS DATE) AS month, count(*) AS churns,
           sum(monthly_charges) AS churned_mrr
    FROM transitions GROUP BY 1
),
re AS (
    SELECT CAST(date_trunc('month', changed_at AT TIME ZONE 'UTC') AS DATE) AS month, count(*) AS reactivations
    FROM live WHERE NOT churned AND seq > 1 AND prev_churned GROUP BY 1
)
SELECT m.month,
       coalesce(ops.signups, 0) AS signups,
       coalesce(ch.churns, 0) AS churns,
       coalesce(re.reactivations, 0) AS reactivations,
       coalesce(ops.deletes, 0) AS deletes,
       CAST(coalesce(ch.churned_mrr, 0) AS DECIMAL(20, 2)) AS churned_mrr
FROM months m LEFT JOIN ops USING (month) LEFT JOIN ch USING (month) LEFT JOIN re USING (month)
