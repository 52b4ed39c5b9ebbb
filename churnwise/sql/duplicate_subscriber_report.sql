WITH per AS (
    SELECT customerID, count(*) AS copies,
           count(DISTINCT (gender, SeniorCitizen, Partner, Dependents, tenure, PhoneService, MultipleLines, InternetService,
                 OnlineSecurity, OnlineBackup, DeviceProtection, TechSupport, StreamingTV, StreamingMovies, Contract,
                 PaperlessBilling, PaymentMethod, MonthlyCharges, TotalCharges, Churn)) AS versions
    FROM subscribers WHERE customerID IS NOT NULL GROUP BY customerID
)
SELECT customerID, copies, versions, versions > 1 AS conflicting FROM per WHERE copies >= 2
