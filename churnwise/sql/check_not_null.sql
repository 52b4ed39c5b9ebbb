WITH raw_input AS (SELECT * FROM subscribers),
-- include: dimension
SELECT customer_id FROM staged WHERE payment_method IS NULL
