WITH per_change AS (
    SELECT change_id, min(changed_at) AS changed_at, min(received_at) AS first_received_at, count(*) AS deliveries
    FROM subscriber_changes GROUP BY change_id
)
SELECT CAST(changed_at AT TIME ZONE 'UTC' AS DATE) AS day,
       count(*) AS changes,
       count(*) FILTER (WHERE epoch_us(first_received_at) - epoch_us(changed_at) > 3600000000) AS late_changes,
       CAST(floor(max(epoch_us(first_received_at) - epoch_us(changed_at)) / 1000000) AS BIGINT) AS max_delay_seconds,
       CAST(sum(deliveries) - count(*) AS BIGINT) AS redeliveries
FROM per_change GROUP BY 1
