-- Revenue KPI components per group of {src} (group columns: {groups}), then the KPIs.
rev_parts{sfx} AS (
    SELECT
        {groups_select}
        count(*) AS n,
        sum(CASE WHEN has_churned THEN 1 ELSE 0 END) AS n_churned,
        sum(CASE WHEN has_churned THEN 0 ELSE 1 END) AS n_active,
        sum(monthly_charges) AS gross,
        sum(monthly_charges) FILTER (WHERE NOT has_churned) AS active,
        sum(monthly_charges) FILTER (WHERE has_churned) AS churned_mrr,
        sum(CASE WHEN NOT has_churned AND churn_risk_label IN ('high', 'critical') THEN monthly_charges ELSE 0 END) AS at_risk,
        sum(CAST(total_charges_imputed * 100 AS HUGEINT)) AS ltv_c, count(total_charges_imputed) AS ltv_n,
        sum(CAST(total_charges_imputed * 100 AS HUGEINT)) FILTER (WHERE has_churned) AS cltv_c,
        count(total_charges_imputed) FILTER (WHERE has_churned) AS cltv_n,
        sum(CAST(total_charges_imputed * 100 AS HUGEINT)) FILTER (WHERE NOT has_churned) AS altv_c,
        count(total_charges_imputed) FILTER (WHERE NOT has_churned) AS altv_n,
        sum(CAST(tenure_months AS HUGEINT)) AS ten_s, count(tenure_months) AS ten_n,
        sum(CAST(tenure_months AS HUGEINT)) FILTER (WHERE has_churned) AS cten_s,
        count(tenure_months) FILTER (WHERE has_churned) AS cten_n
    FROM {src}
    {group_by}
),
rev_h{sfx} AS (
    SELECT
        *,
        CASE WHEN n = 0 THEN NULL ELSE (2 * 10000 * CAST(n_churned AS HUGEINT) + n) // (2 * n) END AS rate_h,
        CASE WHEN ten_n = 0 THEN NULL ELSE sign(ten_s) * ((2 * 10 * abs(ten_s) + ten_n) // (2 * ten_n)) END AS ten_t
    FROM rev_parts{sfx}
),
rev{sfx} AS (
    SELECT
        {groups_select}
        n AS total_customers,
        CAST(n_churned AS BIGINT) AS total_churned,
        CAST(n_active AS BIGINT) AS total_active,
        CAST(gross AS DECIMAL(20, 2)) AS gross_mrr,
        CAST(active AS DECIMAL(20, 2)) AS active_mrr,
        CAST(churned_mrr AS DECIMAL(20, 2)) AS churned_mrr,
        CAST(at_risk AS DECIMAL(20, 2)) AS mrr_at_risk,
        CAST(CASE WHEN active IS NULL OR active = 0 THEN NULL
             ELSE CAST((2 * 10000 * CAST(at_risk * 100 AS HUGEINT) + CAST(active * 100 AS HUGEINT)) // (2 * CAST(active * 100 AS HUGEINT)) AS DECIMAL(38, 0)) * 0.01 END AS DECIMAL(20, 2)) AS pct_mrr_at_risk,
        CAST(CASE WHEN ltv_n = 0 THEN NULL ELSE CAST(sign(ltv_c) * ((2 * abs(ltv_c) + ltv_n) // (2 * ltv_n)) AS DECIMAL(38, 0)) * 0.01 END AS DECIMAL(20, 2)) AS avg_ltv,
        CAST(CASE WHEN cltv_n = 0 THEN NULL ELSE CAST(sign(cltv_c) * ((2 * abs(cltv_c) + cltv_n) // (2 * cltv_n)) AS DECIMAL(38, 0)) * 0.01 END AS DECIMAL(20, 2)) AS avg_churned_ltv,
        CAST(CASE WHEN altv_n = 0 THEN NULL ELSE CAST(sign(altv_c) * ((2 * abs(altv_c) + altv_n) // (2 * altv_n)) AS DECIMAL(38, 0)) * 0.01 END AS DECIMAL(20, 2)) AS avg_active_ltv,
        CAST(CAST(rate_h AS DECIMAL(38, 0)) * 0.01 AS DECIMAL(20, 2)) AS overall_churn_rate_pct,
        CAST(CAST(ten_t AS DECIMAL(38, 0)) * 0.1 AS DECIMAL(20, 1)) AS avg_tenure_months,
        CAST(CASE WHEN cten_n = 0 THEN NULL ELSE CAST(sign(cten_s) * ((2 * 10 * abs(cten_s) + cten_n) // (2 * cten_n)) AS DECIMAL(38, 0)) * 0.1 END AS DECIMAL(20, 1)) AS avg_churned_tenure_months,
        CAST(CASE WHEN ten_t IS NULL OR ten_t = 0 OR rate_h IS NULL THEN NULL
             ELSE CAST(sign(rate_h) * sign(ten_t) * ((2 * 1000 * abs(rate_h) + abs(ten_t)) // (2 * abs(ten_t))) AS DECIMAL(38, 0)) * 0.0001 END AS DECIMAL(20, 4)) AS approx_monthly_churn_rate_pct
    FROM rev_h{sfx}
)
