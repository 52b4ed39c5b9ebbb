WITH
-- include: changes
, per AS (
    SELECT customerID, count(DISTINCT change_id) AS changes, min(changed_at) AS first_changed_at, max(changed_at) AS last_changed_at
    FROM changes GROUP BY customerID
)
SELECT CAST(row_number() OVER (ORDER BY changes DESC, customerID) AS INTEGER) AS rank, customerID, changes, first_changed_at AT TIME ZONE 'UTC' AS first_changed_at, last_changed_at AT TIME ZONE 'UTC' AS last_changed_at
FROM per ORDER BY changes DESC, customerID LIMIT 20
