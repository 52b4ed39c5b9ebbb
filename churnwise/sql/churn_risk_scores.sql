WITH raw_input AS (SELECT * FROM subscribers),
-- include: dimension
SELECT customer_id, churn_risk_score, churn_risk_label FROM dim
