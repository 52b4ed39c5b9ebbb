WITH raw_input AS (SELECT * FROM subscribers),
-- include: dimension
, per_t AS (
    SELECT contract_type, tenure_months, count(*) AS n, count(*) FILTER (WHERE has_churned) AS churned
    FROM dim WHERE tenure_months IS NOT NULL AND tenure_months >= 0 GROUP BY contract_type, tenure_months
),
risk AS (
    SELECT *, sum(n) OVER (PARTITION BY contract_type ORDER BY tenure_months DESC) AS at_risk FROM per_t
)
SELECT contract_type, tenure_months, CAST(at_risk AS BIGINT) AS at_risk, churned,
       product(1.0 - CAST(churned AS DOUBLE) / CAST(at_risk AS DOUBLE)) OVER (PARTITION BY contract_type ORDER BY tenure_months) AS survival
FROM risk
