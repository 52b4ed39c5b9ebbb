SELECT DISTINCT change_id, received_at AT TIME ZONE 'UTC' AS received_at, reason FROM (
    SELECT change_id, received_at, 'unknown_op' AS reason FROM subscriber_changes WHERE op IS NULL OR op NOT IN ('insert', 'update', 'delete')
    UNION ALL
    SELECT change_id, received_at, 'received_before_changed' FROM subscriber_changes WHERE received_at < changed_at
    UNION ALL
    SELECT change_id, received_at, 'tenure_out_of_range' FROM subscriber_changes
    WHERE op IS DISTINCT FROM 'delete' AND (tenure IS NULL OR tenure < 0 OR tenure > 120)
    UNION ALL
    SELECT change_id, received_at, 'malformed_total_charges' FROM subscriber_changes
    WHERE op IS DISTINCT FROM 'delete' AND trim(TotalCharges, ' ') <> '' AND NOT regexp_full_match(trim(TotalCharges, ' '), '-?[0-9]+(\.[0-9]+)?')
)
