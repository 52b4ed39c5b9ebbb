WITH
-- include: changes
, last AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY customerID ORDER BY changed_at DESC, change_id DESC) AS latest FROM changes
    ) WHERE latest = 1
),
delivered AS (
    SELECT * FROM (SELECT DISTINCT * FROM subscribers)
    QUALIFY count(*) OVER (PARTITION BY customerID) = 1 AND customerID IS NOT NULL
),
known AS (
    SELECT * EXCLUDE (change_id, op, changed_at, received_at, source_system, latest) FROM last WHERE op <> 'delete'
),
different AS (SELECT * FROM delivered EXCEPT SELECT * FROM known)
SELECT customerID, CASE WHEN customerID IN (SELECT customerID FROM known) THEN 'update' ELSE 'insert' END AS op, * EXCLUDE (customerID)
FROM different
WHERE customerID NOT IN (SELECT customerID FROM last WHERE op = 'delete')
UNION ALL BY NAME
SELECT customerID, 'delete' AS op FROM known
WHERE customerID NOT IN (SELECT customerID FROM subscribers WHERE customerID IS NOT NULL)
