WITH raw_input AS (SELECT * FROM subscribers),
-- include: dimension
SELECT customer_id, CAST(tenure_months AS VARCHAR) AS value
FROM staged WHERE tenure_months IS NOT NULL AND (tenure_months < 0 OR tenure_months > 120)
