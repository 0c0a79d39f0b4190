-- Bronze financial rows each validity rule rejects, per month.
WITH bronze AS (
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
checked AS (
    SELECT snapshot_date,
           coalesce(Monthly_Inhand_Salary >= 0, false) AS ok_0,
           coalesce(Num_Bank_Accounts >= 0, false) AS ok_1,
           coalesce(Num_Credit_Card >= 0, false) AS ok_2,
           coalesce(Num_of_Loan >= 0, false) AS ok_3,
           coalesce(Delay_from_due_date >= 0, false) AS ok_4,
           coalesce(Num_of_Delayed_Payment >= 0, false) AS ok_5,
           coalesce(Num_Credit_Inquiries >= 0, false) AS ok_6,
           coalesce(Monthly_Balance >= 0, false) AS ok_7,
           coalesce(Interest_Rate BETWEEN 1 AND 100, false) AS ok_8,
           coalesce(Changed_Credit_Limit > 0, false) AS ok_9,
           coalesce(Credit_Utilization_Ratio BETWEEN 0 AND 100, false) AS ok_10
    FROM cleaned
)
SELECT snapshot_date, 'Monthly_Inhand_Salary' AS rule, CAST(count(*) FILTER (WHERE NOT ok_0) AS BIGINT) AS rejected FROM checked GROUP BY snapshot_date
UNION ALL
SELECT snapshot_date, 'Num_Bank_Accounts' AS rule, CAST(count(*) FILTER (WHERE NOT ok_1) AS BIGINT) AS rejected FROM checked GROUP BY snapshot_date
UNION ALL
SELECT snapshot_date, 'Num_Credit_Card' AS rule, CAST(count(*) FILTER (WHERE NOT ok_2) AS BIGINT) AS rejected FROM checked GROUP BY snapshot_date
UNION ALL
SELECT snapshot_date, 'Num_of_Loan' AS rule, CAST(count(*) FILTER (WHERE NOT ok_3) AS BIGINT) AS rejected FROM checked GROUP BY snapshot_date
UNION ALL
SELECT snapshot_date, 'Delay_from_due_date' AS rule, CAST(count(*) FILTER (WHERE NOT ok_4) AS BIGINT) AS rejected FROM checked GROUP BY snapshot_date
UNION ALL
SELECT snapshot_date, 'Num_of_Delayed_Payment' AS rule, CAST(count(*) FILTER (WHERE NOT ok_5) AS BIGINT) AS rejected FROM checked GROUP BY snapshot_date
UNION ALL
SELECT snapshot_date, 'Num_Credit_Inquiries' AS rule, CAST(count(*) FILTER (WHERE NOT ok_6) AS BIGINT) AS rejected FROM checked GROUP BY snapshot_date
UNION ALL
SELECT snapshot_date, 'Monthly_Balance' AS rule, CAST(count(*) FILTER (WHERE NOT ok_7) AS BIGINT) AS rejected FROM checked GROUP BY snapshot_date
UNION ALL
SELECT snapshot_date, 'Interest_Rate' AS rule, CAST(count(*) FILTER (WHERE NOT ok_8) AS BIGINT) AS rejected FROM checked GROUP BY snapshot_date
UNION ALL
SELECT snapshot_date, 'Changed_Credit_Limit' AS rule, CAST(count(*) FILTER (WHERE NOT ok_9) AS BIGINT) AS rejected FROM checked GROUP BY snapshot_date
UNION ALL
SELECT snapshot_date, 'Credit_Utilization_Ratio' AS rule, CAST(count(*) FILTER (WHERE NOT ok_10) AS BIGINT) AS rejected FROM checked GROUP BY snapshot_date
