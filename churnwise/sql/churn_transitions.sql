WITH
-- include: changes
SELECT change_id, customerID, churned_at AT TIME ZONE 'UTC' AS churned_at, tenure, contract_type, monthly_charges FROM transitions
