WITH raw_input AS (SELECT * FROM subscribers),
-- include: dimension
SELECT CAST(customer_id AS VARCHAR) AS value, count(*) AS occurrences
FROM staged WHERE customer_id IS NOT NULL
GROUP BY customer_id HAVING count(*) > 1
