SELECT customerID, count(*) AS changes_estimate
FROM subscriber_changes GROUP BY customerID
HAVING count(*) >= 0.01 * (SELECT count(*) FROM subscriber_changes)
