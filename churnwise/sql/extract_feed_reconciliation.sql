WITH
-- include: changes
, cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY customerID ORDER BY changed_at DESC, change_id DESC) AS rn FROM changes
    ) WHERE rn = 1 AND op <> 'delete'
),
once AS (
    SELECT * FROM subscribers WHERE customerID IN (
        SELECT customerID FROM subscribers WHERE customerID IS NOT NULL GROUP BY customerID HAVING count(*) = 1
    )
)
SELECT col AS column_name, compared, mismatches FROM (
    SELECT count(*) AS compared,
        count(*) FILTER (WHERE x.gender IS DISTINCT FROM f.gender) AS gender,
        count(*) FILTER (WHERE x.SeniorCitizen IS DISTINCT FROM f.SeniorCitizen) AS SeniorCitizen,
        count(*) FILTER (WHERE x.Partner IS DISTINCT FROM f.Partner) AS Partner,
        count(*) FILTER (WHERE x.Dependents IS DISTINCT FROM f.Dependents) AS Dependents,
        count(*) FILTER (WHERE x.tenure IS DISTINCT FROM f.tenure) AS tenure,
        count(*) FILTER (WHERE x.PhoneService IS DISTINCT FROM f.PhoneService) AS PhoneService,
        count(*) FILTER (WHERE x.MultipleLines IS DISTINCT FROM f.MultipleLines) AS MultipleLines,
        count(*) FILTER (WHERE x.InternetService IS DISTINCT FROM f.InternetService) AS InternetService,
        count(*) FILTER (WHERE x.OnlineSecurity IS DISTINCT FROM f.OnlineSecurity) AS OnlineSecurity,
        count(*) FILTER (WHERE x.OnlineBackup IS DISTINCT FROM f.OnlineBackup) AS OnlineBackup,
        count(*) FILTER (WHERE x.DeviceProtection IS DISTINCT FROM f.DeviceProtection) AS DeviceProtection,
        count(*) FILTER (WHERE x.TechSupport IS DISTINCT FROM f.TechSupport) AS TechSupport,
        count(*) FILTER (WHERE x.StreamingTV IS DISTINCT FROM f.StreamingTV) AS StreamingTV,
        count(*) FILTER (WHERE x.StreamingMovies IS DISTINCT FROM f.StreamingMovies) AS StreamingMovies,
        count(*) FILTER (WHERE x.Contract IS DISTINCT FROM f.Contract) AS Contract,
        count(*) FILTER (WHERE x.PaperlessBilling IS DISTINCT FROM f.PaperlessBilling) AS PaperlessBilling,
        count(*) FILTER (WHERE x.PaymentMethod IS DISTINCT FROM f.PaymentMethod) AS PaymentMethod,
        count(*) FILTER (WHERE x.MonthlyCharges IS DISTINCT FROM f.MonthlyCharges) AS MonthlyCharges,
        count(*) FILTER (WHERE x.TotalCharges IS DISTINCT FROM f.TotalCharges) AS TotalCharges,
        count(*) FILTER (WHERE x.Churn IS DISTINCT FROM f.Churn) AS Churn
    FROM once x JOIN cur f ON x.customerID = f.customerID
) UNPIVOT (mismatches FOR col IN (gender, SeniorCitizen, Partner, Dependents, tenure, PhoneService, MultipleLines,
    InternetService, OnlineSecurity, OnlineBackup, DeviceProtection, TechSupport, StreamingTV, StreamingMovies,
    Contract, PaperlessBilling, PaymentMethod, MonthlyCharges, TotalCharges, Churn))
