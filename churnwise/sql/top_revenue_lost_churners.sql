WITH raw_input AS (SELECT * FROM subscribers),
-- include: dimension
SELECT CAST(row_number() OVER (ORDER BY estimated_contract_revenue_lost DESC, customer_id NULLS LAST) AS INTEGER) AS rank,
       customer_id, contract_at_churn, estimated_contract_revenue_lost
FROM fact WHERE estimated_contract_revenue_lost IS NOT NULL
ORDER BY estimated_contract_revenue_lost DESC, customer_id NULLS LAST LIMIT 100
