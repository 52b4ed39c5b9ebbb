WITH
-- include: changes
, last AS (
    SELECT *, row_number() OVER (PARTITION BY customerID ORDER BY changed_at DESC, change_id DESC) AS rn FROM changes
)
SELECT customerID, gender, SeniorCitizen, Partner, Dependents, tenure, PhoneService, MultipleLines, InternetService,
       OnlineSecurity, OnlineBackup, DeviceProtection, TechSupport, StreamingTV, StreamingMovies, Contract,
       PaperlessBilling, PaymentMethod, MonthlyCharges, TotalCharges, Churn,
       change_id AS last_change_id, changed_at AT TIME ZONE 'UTC' AS last_changed_at
FROM last WHERE rn = 1 AND op <> 'delete'
