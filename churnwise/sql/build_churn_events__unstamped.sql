WITH raw_input AS (SELECT * FROM subscribers),
-- include: dimension
SELECT * FROM fact
