-- Rows per value of the categorical silver columns, per month.
WITH bronze_attributes AS (
    SELECT Customer_ID, Name, Age, SSN, Occupation, CAST(ts AS DATE) AS snapshot_date, received_at
    FROM (SELECT *, TRY_CAST(snapshot_date AS TIMESTAMP) AS ts FROM features_attributes) AS r
    WHERE ts = CAST(CAST(ts AS DATE) AS TIMESTAMP)
      AND day(ts) = 1
      AND CAST(ts AS DATE) BETWEEN DATE '2023-01-01' AND DATE '2024-12-01'
),
silver_attributes AS (
    SELECT * FROM (
        SELECT CASE WHEN starts_with(Customer_ID, 'CUS_') THEN Customer_ID ELSE 'CUS_' || Customer_ID END AS Customer_ID,
               TRY_CAST(regexp_extract(trim(replace(Age, '_', ''), ' '), '^([+-]?[0-9]+)([.][0-9]*)?$', 1) AS INTEGER) AS Age,
               Occupation, snapshot_date
        FROM bronze_attributes
    ) AS a
    WHERE Age BETWEEN 18 AND 99
),
bronze AS (
    SELECT Customer_ID, Annual_Income, Monthly_Inhand_Salary, Num_Bank_Accounts, Num_Credit_Card, Interest_Rate, Num_of_Loan, Type_of_Loan, Delay_from_due_date, Num_of_Delayed_Payment, Changed_Credit_Limit, Num_Credit_Inquiries, Credit_Mix, Outstanding_Debt, Credit_Utilization_Ratio, Credit_History_Age, Payment_of_Min_Amount, Total_EMI_per_month, Amount_invested_monthly, Payment_Behaviour, Monthly_Balance, CAST(ts AS DATE) AS snapshot_date, received_at
    FROM (SELECT *, TRY_CAST(snapshot_date AS TIMESTAMP) AS ts FROM features_financials) AS r
    WHERE ts = CAST(CAST(ts AS DATE) AS TIMESTAMP)
      AND day(ts) = 1
      AND CAST(ts AS DATE) BETWEEN DATE '2023-01-01' AND DATE '2024-12-01'
),
cleaned AS (
    SELECT
        CASE WHEN starts_with(Customer_ID, 'CUS_') THEN Customer_ID ELSE 'CUS_' || Customer_ID END AS Customer_ID,
        CASE WHEN regexp_matches(trim(replace(Annual_Income, '_', ''), ' '), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$') THEN TRY_CAST(trim(replace(Annual_Income, '_', ''), ' ') AS FLOAT) END AS Annual_Income,
        CASE WHEN regexp_matches(trim(Monthly_Inhand_Salary, ' '), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$') THEN TRY_CAST(trim(Monthly_Inhand_Salary, ' ') AS FLOAT) END AS Monthly_Inhand_Salary,
        TRY_CAST(regexp_extract(trim(Num_Bank_Accounts, ' '), '^([+-]?[0-9]+)([.][0-9]*)?$', 1) AS INTEGER) AS Num_Bank_Accounts,
        TRY_CAST(regexp_extract(trim(Num_Credit_Card, ' '), '^([+-]?[0-9]+)([.][0-9]*)?$', 1) AS INTEGER) AS Num_Credit_Card,
        CASE WHEN regexp_matches(trim(Interest_Rate, ' '), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$') THEN TRY_CAST(trim(Interest_Rate, ' ') AS FLOAT) END AS Interest_Rate,
        CASE WHEN regexp_matches(trim(replace(Num_of_Loan, '_', ''), ' '), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$') THEN TRY_CAST(trim(replace(Num_of_Loan, '_', ''), ' ') AS FLOAT) END AS Num_of_Loan,
        Type_of_Loan,
        TRY_CAST(regexp_extract(trim(Delay_from_due_date, ' '), '^([+-]?[0-9]+)([.][0-9]*)?$', 1) AS INTEGER) AS Delay_from_due_date,
        TRY_CAST(regexp_extract(trim(replace(Num_of_Delayed_Payment, '_', ''), ' '), '^([+-]?[0-9]+)([.][0-9]*)?$', 1) AS INTEGER) AS Num_of_Delayed_Payment,
        CASE WHEN regexp_matches(trim(replace(Changed_Credit_Limit, '_', ''), ' '), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$') THEN TRY_CAST(trim(replace(Changed_Credit_Limit, '_', ''), ' ') AS FLOAT) END AS Changed_Credit_Limit,
        CASE WHEN regexp_matches(trim(Num_Credit_Inquiries, ' '), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$') THEN TRY_CAST(trim(Num_Credit_Inquiries, ' ') AS FLOAT) END AS Num_Credit_Inquiries,
        Credit_Mix,
        CASE WHEN regexp_matches(trim(replace(Outstanding_Debt, '_', ''), ' '), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$') THEN TRY_CAST(trim(replace(Outstanding_Debt, '_', ''), ' ') AS FLOAT) END AS Outstanding_Debt,
        CASE WHEN regexp_matches(trim(Credit_Utilization_Ratio, ' '), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$') THEN TRY_CAST(trim(Credit_Utilization_Ratio, ' ') AS FLOAT) END AS Credit_Utilization_Ratio,
        TRY_CAST(regexp_extract(trim(split_part(coalesce(Credit_History_Age, '0'), ' ', 1), ' '), '^([+-]?[0-9]+)([.][0-9]*)?$', 1) AS INTEGER) AS Credit_History_Age,
        Payment_of_Min_Amount,
        CASE WHEN regexp_matches(trim(Total_EMI_per_month, ' '), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$') THEN TRY_CAST(trim(Total_EMI_per_month, ' ') AS FLOAT) END AS Total_EMI_per_month,
        CASE WHEN regexp_matches(trim(replace(coalesce(Amount_invested_monthly, '0'), '_', ''), ' '), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$') THEN TRY_CAST(trim(replace(coalesce(Amount_invested_monthly, '0'), '_', ''), ' ') AS FLOAT) END AS Amount_invested_monthly,
        CASE WHEN Payment_Behaviour = '!@9#%8' THEN 'Unknown' ELSE Payment_Behaviour END AS Payment_Behaviour,
        CASE WHEN regexp_matches(trim(replace(Monthly_Balance, '_', ''), ' '), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$') THEN TRY_CAST(trim(replace(Monthly_Balance, '_', ''), ' ') AS FLOAT) END AS Monthly_Balance,
        snapshot_date,
        CASE WHEN Payment_of_Min_Amount = 'Yes' THEN 1 ELSE 0 END AS Is_Min_Payment_Only,
        CASE WHEN CASE WHEN regexp_matches(trim(replace(Num_of_Delayed_Payment, '_', ''), ' '), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$') THEN TRY_CAST(trim(replace(Num_of_Delayed_Payment, '_', ''), ' ') AS FLOAT) END > 6 THEN 1 ELSE 0 END AS Frequent_Late_Payer
    FROM bronze
),
silver_financials AS (
    SELECT * FROM cleaned
    WHERE coalesce(Monthly_Inhand_Salary >= 0, false)
        AND coalesce(Num_Bank_Accounts >= 0, false)
        AND coalesce(Num_Credit_Card >= 0, false)
        AND coalesce(Num_of_Loan >= 0, false)
        AND coalesce(Delay_from_due_date >= 0, false)
        AND coalesce(Num_of_Delayed_Payment >= 0, false)
        AND coalesce(Num_Credit_Inquiries >= 0, false)
        AND coalesce(Monthly_Balance >= 0, false)
        AND coalesce(Interest_Rate BETWEEN 1 AND 100, false)
        AND coalesce(Changed_Credit_Limit > 0, false)
        AND coalesce(Credit_Utilization_Ratio BETWEEN 0 AND 100, false)
),
bronze_clickstream AS (
    SELECT fe_1, fe_2, fe_3, fe_4, fe_5, fe_6, fe_7, fe_8, fe_9, fe_10, fe_11, fe_12, fe_13, fe_14, fe_15, fe_16, fe_17, fe_18, fe_19, fe_20, Customer_ID, CAST(ts AS DATE) AS snapshot_date, received_at
    FROM (SELECT *, TRY_CAST(snapshot_date AS TIMESTAMP) AS ts FROM feature_clickstream) AS r
    WHERE ts = CAST(CAST(ts AS DATE) AS TIMESTAMP)
      AND day(ts) = 1
      AND CAST(ts AS DATE) BETWEEN DATE '2023-01-01' AND DATE '2024-12-01'
),
silver_clickstream AS (
    SELECT TRY_CAST(regexp_extract(trim(fe_1, ' '), '^([+-]?[0-9]+)([.][0-9]*)?$', 1) AS INTEGER) AS fe_1,
           TRY_CAST(regexp_extract(trim(fe_2, ' '), '^([+-]?[0-9]+)([.][0-9]*)?$', 1) AS INTEGER) AS fe_2,
           TRY_CAST(regexp_extract(trim(fe_3, ' '), '^([+-]?[0-9]+)([.][0-9]*)?$', 1) AS INTEGER) AS fe_3,
           TRY_CAST(regexp_extract(trim(fe_4, ' '), '^([+-]?[0-9]+)([.][0-9]*)?$', 1) AS INTEGER) AS fe_4,
           TRY_CAST(regexp_extract(trim(fe_5, ' '), '^([+-]?[0-9]+)([.][0-9]*)?$', 1) AS INTEGER) AS fe_5,
           TRY_CAST(regexp_extract(trim(fe_6, ' '), '^([+-]?[0-9]+)([.][0-9]*)?$', 1) AS INTEGER) AS fe_6,
           TRY_CAST(regexp_extract(trim(fe_7, ' '), '^([+-]?[0-9]+)([.][0-9]*)?$', 1) AS INTEGER) AS fe_7,
           TRY_CAST(regexp_extract(trim(fe_8, ' '), '^([+-]?[0-9]+)([.][0-9]*)?$', 1) AS INTEGER) AS fe_8,
           TRY_CAST(regexp_extract(trim(fe_9, ' '), '^([+-]?[0-9]+)([.][0-9]*)?$', 1) AS INTEGER) AS fe_9,
           TRY_CAST(regexp_extract(trim(fe_10, ' '), '^([+-]?[0-9]+)([.][0-9]*)?$', 1) AS INTEGER) AS fe_10,
           TRY_CAST(regexp_extract(trim(fe_11, ' '), '^([+-]?[0-9]+)([.][0-9]*)?$', 1) AS INTEGER) AS fe_11,
           TRY_CAST(regexp_extract(trim(fe_12, ' '), '^([+-]?[0-9]+)([.][0-9]*)?$', 1) AS INTEGER) AS fe_12,
           TRY_CAST(regexp_extract(trim(fe_13, ' '), '^([+-]?[0-9]+)([.][0-9]*)?$', 1) AS INTEGER) AS fe_13,
           TRY_CAST(regexp_extract(trim(fe_14, ' '), '^([+-]?[0-9]+)([.][0-9]*)?$', 1) AS INTEGER) AS fe_14,
           TRY_CAST(regexp_extract(trim(fe_15, ' '), '^([+-]?[0-9]+)([.][0-9]*)?$', 1) AS INTEGER) AS fe_15,
           TRY_CAST(regexp_extract(trim(fe_16, ' '), '^([+-]?[0-9]+)([.][0-9]*)?$', 1) AS INTEGER) AS fe_16,
           TRY_CAST(regexp_extract(trim(fe_17, ' '), '^([+-]?[0-9]+)([.][0-9]*)?$', 1) AS INTEGER) AS fe_17,
           TRY_CAST(regexp_extract(trim(fe_18, ' '), '^([+-]?[0-9]+)([.][0-9]*)?$', 1) AS INTEGER) AS fe_18,
           TRY_CAST(regexp_extract(trim(fe_19, ' '), '^([+-]?[0-9]+)([.][0-9]*)?$', 1) AS INTEGER) AS fe_19,
           TRY_CAST(regexp_extract(trim(fe_20, ' '), '^([+-]?[0-9]+)([.][0-9]*)?$', 1) AS INTEGER) AS fe_20,
           CASE WHEN starts_with(Customer_ID, 'CUS_') THEN Customer_ID ELSE 'CUS_' || Customer_ID END AS Customer_ID,
           snapshot_date
    FROM bronze_clickstream
),
long AS (
    SELECT 'Occupation' AS "column", snapshot_date, Occupation AS value FROM silver_attributes
    UNION ALL SELECT 'Credit_Mix', snapshot_date, Credit_Mix FROM silver_financials
    UNION ALL SELECT 'Payment_of_Min_Amount', snapshot_date, Payment_of_Min_Amount FROM silver_financials
    UNION ALL SELECT 'Payment_Behaviour', snapshot_date, Payment_Behaviour FROM silver_financials
)
SELECT "column", snapshot_date, value, CAST(count(*) AS BIGINT) AS rows FROM long GROUP BY ALL
