WITH
-- include: changes
, last AS (
    SELECT customerID, op, changed_at, row_number() OVER (PARTITION BY customerID ORDER BY changed_at DESC, change_id DESC) AS rn
    FROM changes
),
ext AS (SELECT customerID, count(*) AS extract_rows FROM subscribers WHERE customerID IS NOT NULL GROUP BY customerID)
SELECT l.customerID, l.changed_at AT TIME ZONE 'UTC' AS deleted_at, e.extract_rows
FROM last l JOIN ext e ON l.customerID = e.customerID
WHERE l.rn = 1 AND l.op = 'delete'
