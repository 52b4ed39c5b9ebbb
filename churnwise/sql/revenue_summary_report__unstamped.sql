WITH raw_input AS (SELECT * FROM subscribers),
-- include: dimension
,
-- include: revenue
SELECT * FROM rev
