-- The change feed reduced to changes: one row per change_id, its first delivery.
changes AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY change_id ORDER BY received_at) AS rn
        FROM subscriber_changes
    ) WHERE rn = 1
),
-- Non-delete changes with the churn flag and contract of the customer's previous non-delete change.
live AS (
    SELECT
        *,
        coalesce(lower(trim(Churn, ' ')) = 'yes', false) AS churned,
        lower(trim(Contract, ' ')) AS contract_norm,
        lag(coalesce(lower(trim(Churn, ' ')) = 'yes', false)) OVER w AS prev_churned,
        lag(lower(trim(Contract, ' '))) OVER w AS prev_contract,
        row_number() OVER w AS seq
    FROM changes
    WHERE op <> 'delete'
    WINDOW w AS (PARTITION BY customerID ORDER BY changed_at, change_id)
),
transitions AS (
    SELECT
        change_id,
        customerID,
        changed_at AS churned_at,
        tenure,
        contract_norm AS contract_type,
        MonthlyCharges AS monthly_charges
    FROM live
    WHERE churned AND seq > 1 AND NOT prev_churned
)
