WITH long AS (
    SELECT 1 AS pos, 'customerID' AS column_name, CAST(customerID AS VARCHAR) AS value FROM subscribers
    UNION ALL
    SELECT 2 AS pos, 'gender' AS column_name, CAST(gender AS VARCHAR) AS value FROM subscribers
    UNION ALL
    SELECT 3 AS pos, 'SeniorCitizen' AS column_name, CAST(SeniorCitizen AS VARCHAR) AS value FROM subscribers
    UNION ALL
    SELECT 4 AS pos, 'Partner' AS column_name, CAST(Partner AS VARCHAR) AS value FROM subscribers
    UNION ALL
    SELECT 5 AS pos, 'Dependents' AS column_name, CAST(Dependents AS VARCHAR) AS value FROM subscribers
    UNION ALL
    SELECT 6 AS pos, 'tenure' AS column_name, CAST(tenure AS VARCHAR) AS value FROM subscribers
    UNION ALL
    SELECT 7 AS pos, 'PhoneService' AS column_name, CAST(PhoneService AS VARCHAR) AS value FROM subscribers
    UNION ALL
    SELECT 8 AS pos, 'MultipleLines' AS column_name, CAST(MultipleLines AS VARCHAR) AS value FROM subscribers
    UNION ALL
    SELECT 9 AS pos, 'InternetService' AS column_name, CAST(InternetService AS VARCHAR) AS value FROM subscribers
    UNION ALL
    SELECT 10 AS pos, 'OnlineSecurity' AS column_name, CAST(OnlineSecurity AS VARCHAR) AS value FROM subscribers
    UNION ALL
    SELECT 11 AS pos, 'OnlineBackup' AS column_name, CAST(OnlineBackup AS VARCHAR) AS value FROM subscribers
    UNION ALL
    SELECT 12 AS pos, 'DeviceProtection' AS column_name, CAST(DeviceProtection AS VARCHAR) AS value FROM subscribers
    UNION ALL
    SELECT 13 AS pos, 'TechSupport' AS column_name, CAST(TechSupport AS VARCHAR) AS value FROM subscribers
    UNION ALL
    SELECT 14 AS pos, 'StreamingTV' AS column_name, CAST(StreamingTV AS VARCHAR) AS value FROM subscribers
    UNION ALL
    SELECT 15 AS pos, 'StreamingMovies' AS column_name, CAST(StreamingMovies AS VARCHAR) AS value FROM subscribers
    UNION ALL
    SELECT 16 AS pos, 'Contract' AS column_name, CAST(Contract AS VARCHAR) AS value FROM subscribers
    UNION ALL
    SELECT 17 AS pos, 'PaperlessBilling' AS column_name, CAST(PaperlessBilling AS VARCHAR) AS value FROM subscribers
    UNION ALL
    SELECT 18 AS pos, 'PaymentMethod' AS column_name, CAST(PaymentMethod AS VARCHAR) AS value FROM subscribers
    UNION ALL
    SELECT 19 AS pos, 'MonthlyCharges' AS column_name, CAST(MonthlyCharges AS VARCHAR) AS value FROM subscribers
    UNION ALL
    SELECT 20 AS pos, 'TotalCharges' AS column_name, CAST(TotalCharges AS VARCHAR) AS value FROM subscribers
    UNION ALL
    SELECT 21 AS pos, 'Churn' AS column_name, CAST(Churn AS VARCHAR) AS value FROM subscribers
),
agg AS (
    SELECT pos, column_name, count(*) AS rows, count(*) FILTER (WHERE value IS NULL) AS nulls,
           count(DISTINCT value) AS distinct_values, max(length(value)) AS len
    FROM long GROUP BY pos, column_name
)
SELECT column_name, rows, nulls, distinct_values,
       CAST(CASE WHEN column_name IN ('SeniorCitizen', 'tenure', 'MonthlyCharges') THEN NULL ELSE len END AS INTEGER) AS max_length
FROM agg ORDER BY pos
