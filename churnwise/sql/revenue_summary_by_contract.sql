WITH raw_input AS (SELECT * FROM subscribers),
-- include: dimension
,
-- include: revenue group=contract_type
SELECT * FROM rev
