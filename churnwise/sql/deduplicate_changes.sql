WITH
-- include: changes
SELECT change_id, customerID, op, changed_at AT TIME ZONE 'UTC' AS changed_at, received_at AT TIME ZONE 'UTC' AS received_at, source_system, gender, SeniorCitizen, Partner, Dependents, tenure,
       PhoneService, MultipleLines, InternetService, OnlineSecurity, OnlineBackup, DeviceProtection, TechSupport,
       StreamingTV, StreamingMovies, Contract, PaperlessBilling, PaymentMethod, MonthlyCharges, TotalCharges, Churn
FROM changes
