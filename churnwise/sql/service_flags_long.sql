WITH raw_input AS (SELECT * FROM subscribers),
-- include: dimension
SELECT customer_id, has_churned, monthly_charges, 'phone_service' AS service_name, CAST(has_phone_service AS INTEGER) AS has_service FROM dim
UNION ALL SELECT customer_id, has_churned, monthly_charges, 'multiple_lines', CAST(has_multiple_lines AS INTEGER) FROM dim
UNION ALL SELECT customer_id, has_churned, monthly_charges, 'internet_service', CAST(has_internet_service AS INTEGER) FROM dim
UNION ALL SELECT customer_id, has_churned, monthly_charges, 'online_security', coalesce(CAST(has_online_security AS INTEGER), 0) FROM dim
UNION ALL SELECT customer_id, has_churned, monthly_charges, 'online_backup', coalesce(CAST(has_online_backup AS INTEGER), 0) FROM dim
UNION ALL SELECT customer_id, has_churned, monthly_charges, 'device_protection', coalesce(CAST(has_device_protection AS INTEGER), 0) FROM dim
UNION ALL SELECT customer_id, has_churned, monthly_charges, 'tech_support', coalesce(CAST(has_tech_support AS INTEGER), 0) FROM dim
UNION ALL SELECT customer_id, has_churned, monthly_charges, 'streaming_tv', coalesce(CAST(has_streaming_tv AS INTEGER), 0) FROM dim
UNION ALL SELECT customer_id, has_churned, monthly_charges, 'streaming_movies', coalesce(CAST(has_streaming_movies AS INTEGER), 0) FROM dim
