SELECT CAST(changed_at AT TIME ZONE 'UTC' AS DATE) AS day,
       count(DISTINCT change_id) AS changes,
       count(DISTINCT customerID) AS customers,
       count(DISTINCT change_id) FILTER (WHERE op = 'delete') AS deletes
FROM subscriber_changes GROUP BY 1
