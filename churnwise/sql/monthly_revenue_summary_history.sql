WITH
-- include: states
,
-- include: dimension raw=existing extra=month,
,
-- include: revenue group=month
SELECT m.month,
       coalesce(r.total_customers, 0) AS total_customers,
       r.* EXCLUDE (month, total_customers)
FROM months m LEFT JOIN rev r USING (month)
