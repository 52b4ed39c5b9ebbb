WITH
-- include: changes
, last_x AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY customerID ORDER BY changed_at DESC, change_id DESC) AS rn
        FROM changes WHERE changed_at < TIMESTAMPTZ '2025-07-01 00:00:00+00'
    ) WHERE rn = 1 AND op <> 'delete'
),
-- include: dimension raw=last_x
SELECT * FROM dim
