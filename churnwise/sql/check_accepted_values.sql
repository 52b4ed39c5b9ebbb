WITH raw_input AS (SELECT * FROM subscribers),
-- include: dimension
SELECT CAST(gender AS VARCHAR) AS value, count(*) AS occurrences
FROM staged WHERE gender IS NOT NULL AND gender NOT IN ('male', 'female')
GROUP BY gender
