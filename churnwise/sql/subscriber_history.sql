WITH
-- include: changes
, ordered AS (
    SELECT *, lead(changed_at) OVER (PARTITION BY customerID ORDER BY changed_at, change_id) AS valid_to FROM changes
)
SELECT change_id, customerID, gender, SeniorCitizen, Partner, Dependents, tenure, PhoneService, MultipleLines,
       InternetService, OnlineSecurity, OnlineBackup, DeviceProtection, TechSupport, StreamingTV, StreamingMovies,
       Contract, PaperlessBilling, PaymentMethod, MonthlyCharges, TotalCharges, Churn,
       changed_at AT TIME ZONE 'UTC' AS valid_from, valid_to AT TIME ZONE 'UTC' AS valid_to, valid_to IS NULL AS is_current
FROM ordered WHERE op <> 'delete'
