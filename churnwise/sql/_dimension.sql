-- Staged, enriched and dimension rows built from the raw relation {raw}.
-- Rates and money are computed in integer hundredths (half away from zero),
-- because DuckDB divides decimals as doubles.
staged{sfx} AS (
    SELECT
        {extra}
        customerID AS customer_id,
        lower(trim(gender, ' ')) AS gender,
        SeniorCitizen AS is_senior_citizen,
        coalesce(lower(trim(Partner, ' ')) = 'yes', false) AS has_partner,
        coalesce(lower(trim(Dependents, ' ')) = 'yes', false) AS has_dependents,
        tenure AS tenure_months,
        lower(trim(Contract, ' ')) AS contract_type,
        coalesce(lower(trim(PaperlessBilling, ' ')) = 'yes', false) AS is_paperless_billing,
        lower(trim(PaymentMethod, ' ')) AS payment_method,
        MonthlyCharges AS monthly_charges,
        CAST(nullif(trim(TotalCharges, ' '), '') AS DECIMAL(10, 2)) AS total_charges,
        coalesce(lower(trim(PhoneService, ' ')) = 'yes', false) AS has_phone_service,
        CASE lower(trim(MultipleLines, ' ')) WHEN 'yes' THEN true WHEN 'no' THEN false END AS has_multiple_lines,
        nullif(lower(trim(InternetService, ' ')), 'no') AS internet_service_type,
        lower(trim(InternetService, ' ')) IS DISTINCT FROM 'no' AS has_internet_service,
        CASE WHEN lower(trim(InternetService, ' ')) IS DISTINCT FROM 'no' THEN coalesce(lower(trim(OnlineSecurity, ' ')) = 'yes', false) END AS has_online_security,
        CASE WHEN lower(trim(InternetService, ' ')) IS DISTINCT FROM 'no' THEN coalesce(lower(trim(OnlineBackup, ' ')) = 'yes', false) END AS has_online_backup,
        CASE WHEN lower(trim(InternetService, ' ')) IS DISTINCT FROM 'no' THEN coalesce(lower(trim(DeviceProtection, ' ')) = 'yes', false) END AS has_device_protection,
        CASE WHEN lower(trim(InternetService, ' ')) IS DISTINCT FROM 'no' THEN coalesce(lower(trim(TechSupport, ' ')) = 'yes', false) END AS has_tech_support,
        CASE WHEN lower(trim(InternetService, ' ')) IS DISTINCT FROM 'no' THEN coalesce(lower(trim(StreamingTV, ' ')) = 'yes', false) END AS has_streaming_tv,
        CASE WHEN lower(trim(InternetService, ' ')) IS DISTINCT FROM 'no' THEN coalesce(lower(trim(StreamingMovies, ' ')) = 'yes', false) END AS has_streaming_movies,
        coalesce(lower(trim(Churn, ' ')) = 'yes', false) AS has_churned
    FROM {raw}
    WHERE NOT coalesce(trim(TotalCharges, ' ') <> '' AND NOT regexp_full_match(trim(TotalCharges, ' '), '-?[0-9]+(\.[0-9]+)?'), false)
),
enriched{sfx} AS (
    SELECT
        *,
        CASE
            WHEN tenure_months = 0 THEN 'new'
            WHEN tenure_months BETWEEN 1 AND 12 THEN 'early'
            WHEN tenure_months BETWEEN 13 AND 24 THEN 'developing'
            WHEN tenure_months BETWEEN 25 AND 48 THEN 'established'
            ELSE 'loyal'
        END AS tenure_segment,
        CAST(CASE contract_type WHEN 'month-to-month' THEN 1 WHEN 'one year' THEN 12 WHEN 'two year' THEN 24 END AS INTEGER) AS contract_length_months,
        CASE contract_type WHEN 'month-to-month' THEN 'short-term' WHEN 'one year' THEN 'medium-term' WHEN 'two year' THEN 'long-term' END AS contract_term_label,
        coalesce(payment_method IN ('bank transfer (automatic)', 'credit card (automatic)'), false) AS is_auto_pay,
        coalesce(total_charges, monthly_charges) AS total_charges_imputed,
        CAST(CASE
            WHEN tenure_months IS NULL OR tenure_months = 0 OR coalesce(total_charges, monthly_charges) IS NULL THEN NULL
            ELSE CAST(sign(CAST(coalesce(total_charges, monthly_charges) * 100 AS HUGEINT)) * sign(tenure_months)
                * ((2 * abs(CAST(coalesce(total_charges, monthly_charges) * 100 AS HUGEINT)) + abs(tenure_months)) // (2 * abs(tenure_months)))
                AS DECIMAL(38, 0)) * 0.01
        END AS DECIMAL(20, 2)) AS avg_monthly_spend,
        CAST(12 * monthly_charges - coalesce(total_charges, monthly_charges) AS DECIMAL(20, 2)) AS implied_annual_discount,
        CAST(CAST(has_phone_service AS INTEGER) + coalesce(CAST(has_multiple_lines AS INTEGER), 0) + CAST(has_internet_service AS INTEGER)
            + coalesce(CAST(has_online_security AS INTEGER), 0) + coalesce(CAST(has_online_backup AS INTEGER), 0)
            + coalesce(CAST(has_device_protection AS INTEGER), 0) + coalesce(CAST(has_tech_support AS INTEGER), 0)
            + coalesce(CAST(has_streaming_tv AS INTEGER), 0) + coalesce(CAST(has_streaming_movies AS INTEGER), 0) AS INTEGER) AS total_services_subscribed,
        CASE WHEN has_partner AND has_dependents THEN 'family' WHEN has_partner THEN 'couple' WHEN has_dependents THEN 'single_parent' ELSE 'single' END AS household_type,
        CAST((CASE contract_type WHEN 'month-to-month' THEN 3 WHEN 'one year' THEN 1 ELSE 0 END)
            + (CASE WHEN tenure_months < 12 THEN 2 ELSE 0 END)
            + (CASE WHEN monthly_charges > 70 THEN 2 ELSE 0 END)
            + (CASE WHEN has_online_security IS NOT DISTINCT FROM true THEN 0 ELSE 1 END)
            + (CASE WHEN has_tech_support IS NOT DISTINCT FROM true THEN 0 ELSE 1 END)
            + (CASE WHEN payment_method IS NOT NULL AND payment_method NOT IN ('bank transfer (automatic)', 'credit card (automatic)') THEN 1 ELSE 0 END)
            + (CASE WHEN is_senior_citizen = 1 AND internet_service_type = 'fiber optic' THEN 1 ELSE 0 END) AS INTEGER) AS churn_risk_score,
        CASE WHEN monthly_charges < 35 THEN 'low' WHEN monthly_charges < 65 THEN 'medium' WHEN monthly_charges < 90 THEN 'high' ELSE 'premium' END AS monthly_charges_tier
    FROM staged{sfx}
),
dim{sfx} AS (
    SELECT
        {extra}
        md5(coalesce(customer_id, '_dbt_utils_surrogate_key_null_')) AS customer_sk,
        customer_id, gender, is_senior_citizen, has_partner, has_dependents, household_type,
        tenure_months, tenure_segment, contract_type, contract_length_months, contract_term_label,
        is_paperless_billing, payment_method, is_auto_pay, has_phone_service, has_multiple_lines,
        has_internet_service, internet_service_type, has_online_security, has_online_backup,
        has_device_protection, has_tech_support, has_streaming_tv, has_streaming_movies,
        total_services_subscribed, monthly_charges, total_charges, total_charges_imputed,
        avg_monthly_spend, monthly_charges_tier, implied_annual_discount, churn_risk_score,
        CASE WHEN churn_risk_score <= 2 THEN 'low' WHEN churn_risk_score <= 5 THEN 'medium' WHEN churn_risk_score <= 8 THEN 'high' ELSE 'critical' END AS churn_risk_label,
        has_churned
    FROM enriched{sfx}
),
fact{sfx} AS (
    SELECT
        customer_sk AS churn_event_sk,
        customer_sk,
        customer_id,
        tenure_months AS months_before_churn,
        tenure_segment AS tenure_segment_at_churn,
        contract_type AS contract_at_churn,
        monthly_charges AS monthly_charges_at_churn,
        total_charges_imputed AS lifetime_revenue,
        monthly_charges AS monthly_revenue_lost,
        CAST(monthly_charges * (contract_length_months - (tenure_months % contract_length_months)) AS DECIMAL(20, 2)) AS estimated_contract_revenue_lost,
        CAST(CASE
            WHEN tenure_months IS NULL OR tenure_months = 0 OR total_charges_imputed IS NULL THEN NULL
            ELSE CAST(sign(CAST(total_charges_imputed * 100 AS HUGEINT)) * sign(tenure_months)
                * ((2 * 12 * ((2 * abs(CAST(total_charges_imputed * 100 AS HUGEINT)) * CAST(100000000000 AS HUGEINT) + abs(tenure_months)) // (2 * abs(tenure_months)))
                    + CAST(100000000000 AS HUGEINT)) // (2 * CAST(100000000000 AS HUGEINT)))
                AS DECIMAL(38, 0)) * 0.01
        END AS DECIMAL(20, 2)) AS annualised_ltv,
        total_services_subscribed, has_internet_service, internet_service_type, churn_risk_score,
        churn_risk_label, payment_method, is_auto_pay, gender, is_senior_citizen, household_type
    FROM dim{sfx}
    WHERE has_churned
)
