WITH raw_input AS (SELECT * FROM subscribers),
-- include: dimension
SELECT customer_id, customer_sk, churn_risk_score, churn_risk_label, contract_type, monthly_charges
FROM dim WHERE NOT has_churned AND churn_risk_label IN ('high', 'critical')
ORDER BY monthly_charges DESC NULLS LAST, churn_risk_score DESC, customer_id NULLS LAST
