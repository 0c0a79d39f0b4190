-- Bronze financial rows that break a validity rule, as delivered, with the rules broken.
WITH bronze AS (
    SELECT Customer_ID, Annual_Income, Monthly_Inhand_Salary, Num_Bank_Accounts, Num_Credit_Card, Interest_Rate, Num_of_Loan, Type_of_Loan, Delay_from_due_date, Num_of_Delayed_Payment, Changed_Credit_Limit, Num_Credit_Inquiries, Credit_Mix, Outstanding_Debt, Credit_Utilization_Ratio, Credit_History_Age, Payment_of_Min_Amount, Total_EMI_per_month, Amount_invested_monthly, Payment_Behaviour, Monthly_Balance, CAST(ts AS DATE) AS snapshot_date, received_at
    FROM (SELECT *, TRY_CAST(snapshot_date AS TIMESTAMP) AS ts FROM features_financials) AS r
    WHERE ts = CAST(CAST(ts AS DATE) AS TIMESTAMP)
      AND day(ts) = 1
      AND CAST(ts AS DATE) BETWEEN DATE '2023-01-01' AND DATE '2024-12-01'
),
cleaned AS (
    SELECT
        b.*,
        CASE WHEN starts_with(Customer_ID, 'CUS_') THEN Customer_ID ELSE 'CUS_' || Customer_ID END AS c_Customer_ID,
        CASE WHEN regexp_matches(trim(replace(Annual_Income, '_', ''), ' '), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$') THEN TRY_CAST(trim(replace(Annual_Income, '_', ''), ' ') AS FLOAT) END AS c_Annual_Income,
        CASE WHEN regexp_matches(trim(Monthly_Inhand_Salary, ' '), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$') THEN TRY_CAST(trim(Monthly_Inhand_Salary, ' ') AS FLOAT) END AS c_Monthly_Inhand_Salary,
        TRY_CAST(regexp_extract(trim(Num_Bank_Accounts, ' '), '^([+-]?[0-9]+)([.][0-9]*)?$', 1) AS INTEGER) AS c_Num_Bank_Accounts,
        TRY_CAST(regexp_extract(trim(Num_Credit_Card, ' '), '^([+-]?[0-9]+)([.][0-9]*)?$', 1) AS INTEGER) AS c_Num_Credit_Card,
        CASE WHEN regexp_matches(trim(Interest_Rate, ' '), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$') THEN TRY_CAST(trim(Interest_Rate, ' ') AS FLOAT) END AS c_Interest_Rate,
        CASE WHEN regexp_matches(trim(replace(Num_of_Loan, '_', ''), ' '), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$') THEN TRY_CAST(trim(replace(Num_of_Loan, '_', ''), ' ') AS FLOAT) END AS c_Num_of_Loan,
        Type_of_Loan AS c_Type_of_Loan,
        TRY_CAST(regexp_extract(trim(Delay_from_due_date, ' '), '^([+-]?[0-9]+)([.][0-9]*)?$', 1) AS INTEGER) AS c_Delay_from_due_date,
        TRY_CAST(regexp_extract(trim(replace(Num_of_Delayed_Payment, '_', ''), ' '), '^([+-]?[0-9]+)([.][0-9]*)?$', 1) AS INTEGER) AS c_Num_of_Delayed_Payment,
        CASE WHEN regexp_matches(trim(replace(Changed_Credit_Limit, '_', ''), ' '), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$') THEN TRY_CAST(trim(replace(Changed_Credit_Limit, '_', ''), ' ') AS FLOAT) END AS c_Changed_Credit_Limit,
        CASE WHEN regexp_matches(trim(Num_Credit_Inquiries, ' '), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$') THEN TRY_CAST(trim(Num_Credit_Inquiries, ' ') AS FLOAT) END AS c_Num_Credit_Inquiries,
        Credit_Mix AS c_Credit_Mix,
        CASE WHEN regexp_matches(trim(replace(Outstanding_Debt, '_', ''), ' '), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$') THEN TRY_CAST(trim(replace(Outstanding_Debt, '_', ''), ' ') AS FLOAT) END AS c_Outstanding_Debt,
        CASE WHEN regexp_matches(trim(Credit_Utilization_Ratio, ' '), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$') THEN TRY_CAST(trim(Credit_Utilization_Ratio, ' ') AS FLOAT) END AS c_Credit_Utilization_Ratio,
        TRY_CAST(regexp_extract(trim(split_part(coalesce(Credit_History_Age, '0'), ' ', 1), ' '), '^([+-]?[0-9]+)([.][0-9]*)?$', 1) AS INTEGER) AS c_Credit_History_Age,
        Payment_of_Min_Amount AS c_Payment_of_Min_Amount,
        CASE WHEN regexp_matches(trim(Total_EMI_per_month, ' '), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$') THEN TRY_CAST(trim(Total_EMI_per_month, ' ') AS FLOAT) END AS c_Total_EMI_per_month,
        CASE WHEN regexp_matches(trim(replace(coalesce(Amount_invested_monthly, '0'), '_', ''), ' '), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$') THEN TRY_CAST(trim(replace(coalesce(Amount_invested_monthly, '0'), '_', ''), ' ') AS FLOAT) END AS c_Amount_invested_monthly,
        CASE WHEN Payment_Behaviour = '!@9#%8' THEN 'Unknown' ELSE Payment_Behaviour END AS c_Payment_Behaviour,
        CASE WHEN regexp_matches(trim(replace(Monthly_Balance, '_', ''), ' '), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$') THEN TRY_CAST(trim(replace(Monthly_Balance, '_', ''), ' ') AS FLOAT) END AS c_Monthly_Balance,
        snapshot_date AS c_snapshot_date,
        CASE WHEN Payment_of_Min_Amount = 'Yes' THEN 1 ELSE 0 END AS c_Is_Min_Payment_Only,
        CASE WHEN CASE WHEN regexp_matches(trim(replace(Num_of_Delayed_Payment, '_', ''), ' '), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$') THEN TRY_CAST(trim(replace(Num_of_Delayed_Payment, '_', ''), ' ') AS FLOAT) END > 6 THEN 1 ELSE 0 END AS c_Frequent_Late_Payer
    FROM bronze AS b
),
q AS (
    SELECT Customer_ID, Annual_Income, Monthly_Inhand_Salary, Num_Bank_Accounts, Num_Credit_Card, Interest_Rate, Num_of_Loan, Type_of_Loan, Delay_from_due_date, Num_of_Delayed_Payment, Changed_Credit_Limit, Num_Credit_Inquiries, Credit_Mix, Outstanding_Debt, Credit_Utilization_Ratio, Credit_History_Age, Payment_of_Min_Amount, Total_EMI_per_month, Amount_invested_monthly, Payment_Behaviour, Monthly_Balance, snapshot_date, received_at,
           list_filter([CASE WHEN NOT coalesce(c_Monthly_Inhand_Salary >= 0, false) THEN 'Monthly_Inhand_Salary' END, CASE WHEN NOT coalesce(c_Num_Bank_Accounts >= 0, false) THEN 'Num_Bank_Accounts' END, CASE WHEN NOT coalesce(c_Num_Credit_Card >= 0, false) THEN 'Num_Credit_Card' END, CASE WHEN NOT coalesce(c_Num_of_Loan >= 0, false) THEN 'Num_of_Loan' END, CASE WHEN NOT coalesce(c_Delay_from_due_date >= 0, false) THEN 'Delay_from_due_date' END, CASE WHEN NOT coalesce(c_Num_of_Delayed_Payment >= 0, false) THEN 'Num_of_Delayed_Payment' END, CASE WHEN NOT coalesce(c_Num_Credit_Inquiries >= 0, false) THEN 'Num_Credit_Inquiries' END, CASE WHEN NOT coalesce(c_Monthly_Balance >= 0, false) THEN 'Monthly_Balance' END, CASE WHEN NOT coalesce(c_Interest_Rate BETWEEN 1 AND 100, false) THEN 'Interest_Rate' END, CASE WHEN NOT coalesce(c_Changed_Credit_Limit > 0, false) THEN 'Changed_Credit_Limit' END, CASE WHEN NOT coalesce(c_Credit_Utilization_Ratio BETWEEN 0 AND 100, false) THEN 'Credit_Utilization_Ratio' END], lambda x: x IS NOT NULL) AS failed_rules
    FROM cleaned
)
SELECT * FROM q WHERE len(failed_rules) > 0
