-- Month spine of the feed and every customer's state at each month end (brute force grid).
span AS (
    SELECT CAST(date_trunc('month', min(changed_at AT TIME ZONE 'UTC')) AS DATE) AS m0,
           CAST(date_trunc('month', max(changed_at AT TIME ZONE 'UTC')) AS DATE) AS m1
    FROM subscriber_changes
),
months AS (
    SELECT CAST(unnest(generate_series(m0, m1, INTERVAL 1 MONTH)) AS DATE) AS month FROM span
),
per_month AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, CAST(date_trunc('month', changed_at AT TIME ZONE 'UTC') AS DATE) AS state_month,
               row_number() OVER (PARTITION BY customerID, date_trunc('month', changed_at AT TIME ZONE 'UTC')
                                  ORDER BY changed_at DESC, change_id DESC) AS rn
        FROM (SELECT * EXCLUDE (dn) FROM (
            SELECT *, row_number() OVER (PARTITION BY change_id ORDER BY received_at) AS dn FROM subscriber_changes
        ) WHERE dn = 1)
    ) WHERE rn = 1
),
grid AS (
    SELECT c.customerID, m.month FROM (SELECT DISTINCT customerID FROM subscriber_changes) c CROSS JOIN months m
),
states AS (
    SELECT g.month, p.* EXCLUDE (state_month)
    FROM grid g ASOF JOIN per_month p ON g.customerID = p.customerID AND g.month >= p.state_month
),
existing AS (
    SELECT * FROM states WHERE op <> 'delete'
)
