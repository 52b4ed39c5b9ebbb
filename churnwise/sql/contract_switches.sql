WITH
-- include: changes
SELECT CAST(date_trunc('month', changed_at AT TIME ZONE 'UTC') AS DATE) AS month,
       prev_contract AS from_contract, contract_norm AS to_contract, count(*) AS switches
FROM live
WHERE seq > 1 AND prev_contract IS NOT NULL AND contract_norm IS NOT NULL AND prev_contract <> contract_norm
GROUP BY 1, 2, 3
