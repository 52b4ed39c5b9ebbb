WITH
-- include: states
, vals AS (
    SELECT customerID, month,
           CASE WHEN op <> 'delete' AND NOT coalesce(lower(trim(Churn, ' ')) = 'yes', false) THEN coalesce(MonthlyCharges, 0) ELSE 0 END AS c
    FROM states
),
full_grid AS (
    SELECT g.customerID, g.month, coalesce(v.c, 0) AS c FROM grid g LEFT JOIN vals v USING (customerID, month)
),
moves AS (
    SELECT month, c, coalesce(lag(c) OVER (PARTITION BY customerID ORDER BY month), 0) AS p FROM full_grid
),
agg AS (
    SELECT month,
           coalesce(sum(c) FILTER (WHERE p = 0 AND c > 0), 0) AS new_mrr,
           coalesce(sum(c - p) FILTER (WHERE p > 0 AND c > p), 0) AS expansion_mrr,
           coalesce(sum(p - c) FILTER (WHERE c > 0 AND p > c), 0) AS contraction_mrr,
           coalesce(sum(p) FILTER (WHERE c = 0 AND p > 0), 0) AS churned_mrr
    FROM moves GROUP BY month
)
SELECT month,
       CAST(new_mrr AS DECIMAL(20, 2)) AS new_mrr,
       CAST(expansion_mrr AS DECIMAL(20, 2)) AS expansion_mrr,
       CAST(contraction_mrr AS DECIMAL(20, 2)) AS contraction_mrr,
       CAST(churned_mrr AS DECIMAL(20, 2)) AS churned_mrr,
       CAST(new_mrr + expansion_mrr - contraction_mrr - churned_mrr AS DECIMAL(20, 2)) AS net_change
FROM agg WHERE month > (SELECT m0 FROM span)
