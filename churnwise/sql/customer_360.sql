WITH raw_input AS (SELECT * FROM subscribers),
-- include: dimension
,
-- include: changes
, activity AS (
    SELECT customerID, count(DISTINCT change_id) AS feed_changes, max(changed_at) AS last_changed_at
    FROM subscriber_changes GROUP BY customerID
),
first_churn AS (SELECT customerID, min(churned_at) AS first_churned_at FROM transitions GROUP BY customerID)
SELECT d.customer_id, d.customer_sk, d.churn_risk_label, d.has_churned,
       coalesce(a.feed_changes, 0) AS feed_changes, a.last_changed_at AT TIME ZONE 'UTC' AS last_changed_at,
       f.first_churned_at AT TIME ZONE 'UTC' AS first_churned_at
FROM dim d
LEFT JOIN activity a ON a.customerID = d.customer_id
LEFT JOIN first_churn f ON f.customerID = d.customer_id
