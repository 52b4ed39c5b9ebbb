WITH raw_input AS (SELECT * FROM subscribers),
-- include: dimension
SELECT customer_id AS value FROM fact f
WHERE customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim d WHERE d.customer_id = f.customer_id)
