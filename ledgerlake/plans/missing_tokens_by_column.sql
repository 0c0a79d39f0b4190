-- Nulls, blanks and missing-value tokens per raw text column.
SELECT 'features_attributes' AS "table", 'Customer_ID' AS "column",
       CAST(count(*) FILTER (WHERE "Customer_ID" IS NULL) AS BIGINT) AS nulls,
       CAST(count(*) FILTER (WHERE regexp_matches("Customer_ID", '^\s*$')) AS BIGINT) AS blanks,
       CAST(count(*) FILTER (WHERE "Customer_ID" IN ('#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS BIGINT) AS tokens
FROM features_attributes
UNION ALL
SELECT 'features_attributes' AS "table", 'Name' AS "column",
       CAST(count(*) FILTER (WHERE "Name" IS NULL) AS BIGINT) AS nulls,
       CAST(count(*) FILTER (WHERE regexp_matches("Name", '^\s*$')) AS BIGINT) AS blanks,
       CAST(count(*) FILTER (WHERE "Name" IN ('#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS BIGINT) AS tokens
FROM features_attributes
UNION ALL
SELECT 'features_attributes' AS "table", 'Age' AS "column",
       CAST(count(*) FILTER (WHERE "Age" IS NULL) AS BIGINT) AS nulls,
       CAST(count(*) FILTER (WHERE regexp_matches("Age", '^\s*$')) AS BIGINT) AS blanks,
       CAST(count(*) FILTER (WHERE "Age" IN ('#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS BIGINT) AS tokens
FROM features_attributes
UNION ALL
SELECT 'features_attributes' AS "table", 'SSN' AS "column",
       CAST(count(*) FILTER (WHERE "SSN" IS NULL) AS BIGINT) AS nulls,
       CAST(count(*) FILTER (WHERE regexp_matches("SSN", '^\s*$')) AS BIGINT) AS blanks,
       CAST(count(*) FILTER (WHERE "SSN" IN ('#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS BIGINT) AS tokens
FROM features_attributes
UNION ALL
SELECT 'features_attributes' AS "table", 'Occupation' AS "column",
       CAST(count(*) FILTER (WHERE "Occupation" IS NULL) AS BIGINT) AS nulls,
       CAST(count(*) FILTER (WHERE regexp_matches("Occupation", '^\s*$')) AS BIGINT) AS blanks,
       CAST(count(*) FILTER (WHERE "Occupation" IN ('#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS BIGINT) AS tokens
FROM features_attributes
UNION ALL
SELECT 'features_attributes' AS "table", 'snapshot_date' AS "column",
       CAST(count(*) FILTER (WHERE "snapshot_date" IS NULL) AS BIGINT) AS nulls,
       CAST(count(*) FILTER (WHERE regexp_matches("snapshot_date", '^\s*$')) AS BIGINT) AS blanks,
       CAST(count(*) FILTER (WHERE "snapshot_date" IN ('#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS BIGINT) AS tokens
FROM features_attributes
UNION ALL
SELECT 'features_financials' AS "table", 'Customer_ID' AS "column",
       CAST(count(*) FILTER (WHERE "Customer_ID" IS NULL) AS BIGINT) AS nulls,
       CAST(count(*) FILTER (WHERE regexp_matches("Customer_ID", '^\s*$')) AS BIGINT) AS blanks,
       CAST(count(*) FILTER (WHERE "Customer_ID" IN ('#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS BIGINT) AS tokens
FROM features_financials
UNION ALL
SELECT 'features_financials' AS "table", 'Annual_Income' AS "column",
       CAST(count(*) FILTER (WHERE "Annual_Income" IS NULL) AS BIGINT) AS nulls,
       CAST(count(*) FILTER (WHERE regexp_matches("Annual_Income", '^\s*$')) AS BIGINT) AS blanks,
       CAST(count(*) FILTER (WHERE "Annual_Income" IN ('#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS BIGINT) AS tokens
FROM features_financials
UNION ALL
SELECT 'features_financials' AS "table", 'Monthly_Inhand_Salary' AS "column",
       CAST(count(*) FILTER (WHERE "Monthly_Inhand_Salary" IS NULL) AS BIGINT) AS nulls,
       CAST(count(*) FILTER (WHERE regexp_matches("Monthly_Inhand_Salary", '^\s*$')) AS BIGINT) AS blanks,
       CAST(count(*) FILTER (WHERE "Monthly_Inhand_Salary" IN ('#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS BIGINT) AS tokens
FROM features_financials
UNION ALL
SELECT 'features_financials' AS "table", 'Num_Bank_Accounts' AS "column",
       CAST(count(*) FILTER (WHERE "Num_Bank_Accounts" IS NULL) AS BIGINT) AS nulls,
       CAST(count(*) FILTER (WHERE regexp_matches("Num_Bank_Accounts", '^\s*$')) AS BIGINT) AS blanks,
       CAST(count(*) FILTER (WHERE "Num_Bank_Accounts" IN ('#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS BIGINT) AS tokens
FROM features_financials
UNION ALL
SELECT 'features_financials' AS "table", 'Num_Credit_Card' AS "column",
       CAST(count(*) FILTER (WHERE "Num_Credit_Card" IS NULL) AS BIGINT) AS nulls,
       CAST(count(*) FILTER (WHERE regexp_matches("Num_Credit_Card", '^\s*$')) AS BIGINT) AS blanks,
       CAST(count(*) FILTER (WHERE "Num_Credit_Card" IN ('#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS BIGINT) AS tokens
FROM features_financials
UNION ALL
SELECT 'features_financials' AS "table", 'Interest_Rate' AS "column",
       CAST(count(*) FILTER (WHERE "Interest_Rate" IS NULL) AS BIGINT) AS nulls,
       CAST(count(*) FILTER (WHERE regexp_matches("Interest_Rate", '^\s*$')) AS BIGINT) AS blanks,
       CAST(count(*) FILTER (WHERE "Interest_Rate" IN ('#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS BIGINT) AS tokens
FROM features_financials
UNION ALL
SELECT 'features_financials' AS "table", 'Num_of_Loan' AS "column",
       CAST(count(*) FILTER (WHERE "Num_of_Loan" IS NULL) AS BIGINT) AS nulls,
       CAST(count(*) FILTER (WHERE regexp_matches("Num_of_Loan", '^\s*$')) AS BIGINT) AS blanks,
       CAST(count(*) FILTER (WHERE "Num_of_Loan" IN ('#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS BIGINT) AS tokens
FROM features_financials
UNION ALL
SELECT 'features_financials' AS "table", 'Type_of_Loan' AS "column",
       CAST(count(*) FILTER (WHERE "Type_of_Loan" IS NULL) AS BIGINT) AS nulls,
       CAST(count(*) FILTER (WHERE regexp_matches("Type_of_Loan", '^\s*$')) AS BIGINT) AS blanks,
       CAST(count(*) FILTER (WHERE "Type_of_Loan" IN ('#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS BIGINT) AS tokens
FROM features_financials
UNION ALL
SELECT 'features_financials' AS "table", 'Delay_from_due_date' AS "column",
       CAST(count(*) FILTER (WHERE "Delay_from_due_date" IS NULL) AS BIGINT) AS nulls,
       CAST(count(*) FILTER (WHERE regexp_matches("Delay_from_due_date", '^\s*$')) AS BIGINT) AS blanks,
       CAST(count(*) FILTER (WHERE "Delay_from_due_date" IN ('#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS BIGINT) AS tokens
FROM features_financials
UNION ALL
SELECT 'features_financials' AS "table", 'Num_of_Delayed_Payment' AS "column",
       CAST(count(*) FILTER (WHERE "Num_of_Delayed_Payment" IS NULL) AS BIGINT) AS nulls,
       CAST(count(*) FILTER (WHERE regexp_matches("Num_of_Delayed_Payment", '^\s*$')) AS BIGINT) AS blanks,
       CAST(count(*) FILTER (WHERE "Num_of_Delayed_Payment" IN ('#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS BIGINT) AS tokens
FROM features_financials
UNION ALL
SELECT 'features_financials' AS "table", 'Changed_Credit_Limit' AS "column",
       CAST(count(*) FILTER (WHERE "Changed_Credit_Limit" IS NULL) AS BIGINT) AS nulls,
       CAST(count(*) FILTER (WHERE regexp_matches("Changed_Credit_Limit", '^\s*$')) AS BIGINT) AS blanks,
       CAST(count(*) FILTER (WHERE "Changed_Credit_Limit" IN ('#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS BIGINT) AS tokens
FROM features_financials
UNION ALL
SELECT 'features_financials' AS "table", 'Num_Credit_Inquiries' AS "column",
       CAST(count(*) FILTER (WHERE "Num_Credit_Inquiries" IS NULL) AS BIGINT) AS nulls,
       CAST(count(*) FILTER (WHERE regexp_matches("Num_Credit_Inquiries", '^\s*$')) AS BIGINT) AS blanks,
       CAST(count(*) FILTER (WHERE "Num_Credit_Inquiries" IN ('#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS BIGINT) AS tokens
FROM features_financials
UNION ALL
SELECT 'features_financials' AS "table", 'Credit_Mix' AS "column",
       CAST(count(*) FILTER (WHERE "Credit_Mix" IS NULL) AS BIGINT) AS nulls,
       CAST(count(*) FILTER (WHERE regexp_matches("Credit_Mix", '^\s*$')) AS BIGINT) AS blanks,
       CAST(count(*) FILTER (WHERE "Credit_Mix" IN ('#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS BIGINT) AS tokens
FROM features_financials
UNION ALL
SELECT 'features_financials' AS "table", 'Outstanding_Debt' AS "column",
       CAST(count(*) FILTER (WHERE "Outstanding_Debt" IS NULL) AS BIGINT) AS nulls,
       CAST(count(*) FILTER (WHERE regexp_matches("Outstanding_Debt", '^\s*$')) AS BIGINT) AS blanks,
       CAST(count(*) FILTER (WHERE "Outstanding_Debt" IN ('#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS BIGINT) AS tokens
FROM features_financials
UNION ALL
SELECT 'features_financials' AS "table", 'Credit_Utilization_Ratio' AS "column",
       CAST(count(*) FILTER (WHERE "Credit_Utilization_Ratio" IS NULL) AS BIGINT) AS nulls,
       CAST(count(*) FILTER (WHERE regexp_matches("Credit_Utilization_Ratio", '^\s*$')) AS BIGINT) AS blanks,
       CAST(count(*) FILTER (WHERE "Credit_Utilization_Ratio" IN ('#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS BIGINT) AS tokens
FROM features_financials
UNION ALL
SELECT 'features_financials' AS "table", 'Credit_History_Age' AS "column",
       CAST(count(*) FILTER (WHERE "Credit_History_Age" IS NULL) AS BIGINT) AS nulls,
       CAST(count(*) FILTER (WHERE regexp_matches("Credit_History_Age", '^\s*$')) AS BIGINT) AS blanks,
       CAST(count(*) FILTER (WHERE "Credit_History_Age" IN ('#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS BIGINT) AS tokens
FROM features_financials
UNION ALL
SELECT 'features_financials' AS "table", 'Payment_of_Min_Amount' AS "column",
       CAST(count(*) FILTER (WHERE "Payment_of_Min_Amount" IS NULL) AS BIGINT) AS nulls,
       CAST(count(*) FILTER (WHERE regexp_matches("Payment_of_Min_Amount", '^\s*$')) AS BIGINT) AS blanks,
       CAST(count(*) FILTER (WHERE "Payment_of_Min_Amount" IN ('#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS BIGINT) AS tokens
FROM features_financials
UNION ALL
SELECT 'features_financials' AS "table", 'Total_EMI_per_month' AS "column",
       CAST(count(*) FILTER (WHERE "Total_EMI_per_month" IS NULL) AS BIGINT) AS nulls,
       CAST(count(*) FILTER (WHERE regexp_matches("Total_EMI_per_month", '^\s*$')) AS BIGINT) AS blanks,
       CAST(count(*) FILTER (WHERE "Total_EMI_per_month" IN ('#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS BIGINT) AS tokens
FROM features_financials
UNION ALL
SELECT 'features_financials' AS "table", 'Amount_invested_monthly' AS "column",
       CAST(count(*) FILTER (WHERE "Amount_invested_monthly" IS NULL) AS BIGINT) AS nulls,
       CAST(count(*) FILTER (WHERE regexp_matches("Amount_invested_monthly", '^\s*$')) AS BIGINT) AS blanks,
       CAST(count(*) FILTER (WHERE "Amount_invested_monthly" IN ('#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS BIGINT) AS tokens
FROM features_financials
UNION ALL
SELECT 'features_financials' AS "table", 'Payment_Behaviour' AS "column",
       CAST(count(*) FILTER (WHERE "Payment_Behaviour" IS NULL) AS BIGINT) AS nulls,
       CAST(count(*) FILTER (WHERE regexp_matches("Payment_Behaviour", '^\s*$')) AS BIGINT) AS blanks,
       CAST(count(*) FILTER (WHERE "Payment_Behaviour" IN ('#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS BIGINT) AS tokens
FROM features_financials
UNION ALL
SELECT 'features_financials' AS "table", 'Monthly_Balance' AS "column",
       CAST(count(*) FILTER (WHERE "Monthly_Balance" IS NULL) AS BIGINT) AS nulls,
       CAST(count(*) FILTER (WHERE regexp_matches("Monthly_Balance", '^\s*$')) AS BIGINT) AS blanks,
       CAST(count(*) FILTER (WHERE "Monthly_Balance" IN ('#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS BIGINT) AS tokens
FROM features_financials
UNION ALL
SELECT 'features_financials' AS "table", 'snapshot_date' AS "column",
       CAST(count(*) FILTER (WHERE "snapshot_date" IS NULL) AS BIGINT) AS nulls,
       CAST(count(*) FILTER (WHERE regexp_matches("snapshot_date", '^\s*$')) AS BIGINT) AS blanks,
       CAST(count(*) FILTER (WHERE "snapshot_date" IN ('#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS BIGINT) AS tokens
FROM features_financials
UNION ALL
SELECT 'feature_clickstream' AS "table", 'fe_1' AS "column",
       CAST(count(*) FILTER (WHERE "fe_1" IS NULL) AS BIGINT) AS nulls,
       CAST(count(*) FILTER (WHERE regexp_matches("fe_1", '^\s*$')) AS BIGINT) AS blanks,
       CAST(count(*) FILTER (WHERE "fe_1" IN ('#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS BIGINT) AS tokens
FROM feature_clickstream
UNION ALL
SELECT 'feature_clickstream' AS "table", 'fe_2' AS "column",
       CAST(count(*) FILTER (WHERE "fe_2" IS NULL) AS BIGINT) AS nulls,
       CAST(count(*) FILTER (WHERE regexp_matches("fe_2", '^\s*$')) AS BIGINT) AS blanks,
       CAST(count(*) FILTER (WHERE "fe_2" IN ('#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS BIGINT) AS tokens
FROM feature_clickstream
UNION ALL
SELECT 'feature_clickstream' AS "table", 'fe_3' AS "column",
       CAST(count(*) FILTER (WHERE "fe_3" IS NULL) AS BIGINT) AS nulls,
       CAST(count(*) FILTER (WHERE regexp_matches("fe_3", '^\s*$')) AS BIGINT) AS blanks,
       CAST(count(*) FILTER (WHERE "fe_3" IN ('#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS BIGINT) AS tokens
FROM feature_clickstream
UNION ALL
SELECT 'feature_clickstream' AS "table", 'fe_4' AS "column",
       CAST(count(*) FILTER (WHERE "fe_4" IS NULL) AS BIGINT) AS nulls,
       CAST(count(*) FILTER (WHERE regexp_matches("fe_4", '^\s*$')) AS BIGINT) AS blanks,
       CAST(count(*) FILTER (WHERE "fe_4" IN ('#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS BIGINT) AS tokens
FROM feature_clickstream
UNION ALL
SELECT 'feature_clickstream' AS "table", 'fe_5' AS "column",
       CAST(count(*) FILTER (WHERE "fe_5" IS NULL) AS BIGINT) AS nulls,
       CAST(count(*) FILTER (WHERE regexp_matches("fe_5", '^\s*$')) AS BIGINT) AS blanks,
       CAST(count(*) FILTER (WHERE "fe_5" IN ('#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS BIGINT) AS tokens
FROM feature_clickstream
UNION ALL
SELECT 'feature_clickstream' AS "table", 'fe_6' AS "column",
       CAST(count(*) FILTER (WHERE "fe_6" IS NULL) AS BIGINT) AS nulls,
       CAST(count(*) FILTER (WHERE regexp_matches("fe_6", '^\s*$')) AS BIGINT) AS blanks,
       CAST(count(*) FILTER (WHERE "fe_6" IN ('#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS BIGINT) AS tokens
FROM feature_clickstream
UNION ALL
SELECT 'feature_clickstream' AS "table", 'fe_7' AS "column",
       CAST(count(*) FILTER (WHERE "fe_7" IS NULL) AS BIGINT) AS nulls,
       CAST(count(*) FILTER (WHERE regexp_matches("fe_7", '^\s*$')) AS BIGINT) AS blanks,
       CAST(count(*) FILTER (WHERE "fe_7" IN ('#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS BIGINT) AS tokens
FROM feature_clickstream
UNION ALL
SELECT 'feature_clickstream' AS "table", 'fe_8' AS "column",
       CAST(count(*) FILTER (WHERE "fe_8" IS NULL) AS BIGINT) AS nulls,
       CAST(count(*) FILTER (WHERE regexp_matches("fe_8", '^\s*$')) AS BIGINT) AS blanks,
       CAST(count(*) FILTER (WHERE "fe_8" IN ('#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS BIGINT) AS tokens
FROM feature_clickstream
UNION ALL
SELECT 'feature_clickstream' AS "table", 'fe_9' AS "column",
       CAST(count(*) FILTER (WHERE "fe_9" IS NULL) AS BIGINT) AS nulls,
       CAST(count(*) FILTER (WHERE regexp_matches("fe_9", '^\s*$')) AS BIGINT) AS blanks,
       CAST(count(*) FILTER (WHERE "fe_9" IN ('#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS BIGINT) AS tokens
FROM feature_clickstream
UNION ALL
SELECT 'feature_clickstream' AS "table", 'fe_10' AS "column",
       CAST(count(*) FILTER (WHERE "fe_10" IS NULL) AS BIGINT) AS nulls,
       CAST(count(*) FILTER (WHERE regexp_matches("fe_10", '^\s*$')) AS BIGINT) AS blanks,
       CAST(count(*) FILTER (WHERE "fe_10" IN ('#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS BIGINT) AS tokens
FROM feature_clickstream
UNION ALL
SELECT 'feature_clickstream' AS "table", 'fe_11' AS "column",
       CAST(count(*) FILTER (WHERE "fe_11" IS NULL) AS BIGINT) AS nulls,
       CAST(count(*) FILTER (WHERE regexp_matches("fe_11", '^\s*$')) AS BIGINT) AS blanks,
       CAST(count(*) FILTER (WHERE "fe_11" IN ('#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS BIGINT) AS tokens
FROM feature_clickstream
UNION ALL
SELECT 'feature_clickstream' AS "table", 'fe_12' AS "column",
       CAST(count(*) FILTER (WHERE "fe_12" IS NULL) AS BIGINT) AS nulls,
       CAST(count(*) FILTER (WHERE regexp_matches("fe_12", '^\s*$')) AS BIGINT) AS blanks,
       CAST(count(*) FILTER (WHERE "fe_12" IN ('#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS BIGINT) AS tokens
FROM feature_clickstream
UNION ALL
SELECT 'feature_clickstream' AS "table", 'fe_13' AS "column",
       CAST(count(*) FILTER (WHERE "fe_13" IS NULL) AS BIGINT) AS nulls,
       CAST(count(*) FILTER (WHERE regexp_matches("fe_13", '^\s*$')) AS BIGINT) AS blanks,
       CAST(count(*) FILTER (WHERE "fe_13" IN ('#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS BIGINT) AS tokens
FROM feature_clickstream
UNION ALL
SELECT 'feature_clickstream' AS "table", 'fe_14' AS "column",
       CAST(count(*) FILTER (WHERE "fe_14" IS NULL) AS BIGINT) AS nulls,
       CAST(count(*) FILTER (WHERE regexp_matches("fe_14", '^\s*$')) AS BIGINT) AS blanks,
       CAST(count(*) FILTER (WHERE "fe_14" IN ('#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS BIGINT) AS tokens
FROM feature_clickstream
UNION ALL
SELECT 'feature_clickstream' AS "table", 'fe_15' AS "column",
       CAST(count(*) FILTER (WHERE "fe_15" IS NULL) AS BIGINT) AS nulls,
       CAST(count(*) FILTER (WHERE regexp_matches("fe_15", '^\s*$')) AS BIGINT) AS blanks,
       CAST(count(*) FILTER (WHERE "fe_15" IN ('#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS BIGINT) AS tokens
FROM feature_clickstream
UNION ALL
SELECT 'feature_clickstream' AS "table", 'fe_16' AS "column",
       CAST(count(*) FILTER (WHERE "fe_16" IS NULL) AS BIGINT) AS nulls,
       CAST(count(*) FILTER (WHERE regexp_matches("fe_16", '^\s*$')) AS BIGINT) AS blanks,
       CAST(count(*) FILTER (WHERE "fe_16" IN ('#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS BIGINT) AS tokens
FROM feature_clickstream
UNION ALL
SELECT 'feature_clickstream' AS "table", 'fe_17' AS "column",
       CAST(count(*) FILTER (WHERE "fe_17" IS NULL) AS BIGINT) AS nulls,
       CAST(count(*) FILTER (WHERE regexp_matches("fe_17", '^\s*$')) AS BIGINT) AS blanks,
       CAST(count(*) FILTER (WHERE "fe_17" IN ('#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS BIGINT) AS tokens
FROM feature_clickstream
UNION ALL
SELECT 'feature_clickstream' AS "table", 'fe_18' AS "column",
       CAST(count(*) FILTER (WHERE "fe_18" IS NULL) AS BIGINT) AS nulls,
       CAST(count(*) FILTER (WHERE regexp_matches("fe_18", '^\s*$')) AS BIGINT) AS blanks,
       CAST(count(*) FILTER (WHERE "fe_18" IN ('#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS BIGINT) AS tokens
FROM feature_clickstream
UNION ALL
SELECT 'feature_clickstream' AS "table", 'fe_19' AS "column",
       CAST(count(*) FILTER (WHERE "fe_19" IS NULL) AS BIGINT) AS nulls,
       CAST(count(*) FILTER (WHERE regexp_matches("fe_19", '^\s*$')) AS BIGINT) AS blanks,
       CAST(count(*) FILTER (WHERE "fe_19" IN ('#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS BIGINT) AS tokens
FROM feature_clickstream
UNION ALL
SELECT 'feature_clickstream' AS "table", 'fe_20' AS "column",
       CAST(count(*) FILTER (WHERE "fe_20" IS NULL) AS BIGINT) AS nulls,
       CAST(count(*) FILTER (WHERE regexp_matches("fe_20", '^\s*$')) AS BIGINT) AS blanks,
       CAST(count(*) FILTER (WHERE "fe_20" IN ('#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS BIGINT) AS tokens
FROM feature_clickstream
UNION ALL
SELECT 'feature_clickstream' AS "table", 'Customer_ID' AS "column",
       CAST(count(*) FILTER (WHERE "Customer_ID" IS NULL) AS BIGINT) AS nulls,
       CAST(count(*) FILTER (WHERE regexp_matches("Customer_ID", '^\s*$')) AS BIGINT) AS blanks,
       CAST(count(*) FILTER (WHERE "Customer_ID" IN ('#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS BIGINT) AS tokens
FROM feature_clickstream
UNION ALL
SELECT 'feature_clickstream' AS "table", 'snapshot_date' AS "column",
       CAST(count(*) FILTER (WHERE "snapshot_date" IS NULL) AS BIGINT) AS nulls,
       CAST(count(*) FILTER (WHERE regexp_matches("snapshot_date", '^\s*$')) AS BIGINT) AS blanks,
       CAST(count(*) FILTER (WHERE "snapshot_date" IN ('#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS BIGINT) AS tokens
FROM feature_clickstream
UNION ALL
SELECT 'lms_loan_daily' AS "table", 'loan_id' AS "column",
       CAST(count(*) FILTER (WHERE "loan_id" IS NULL) AS BIGINT) AS nulls,
       CAST(count(*) FILTER (WHERE regexp_matches("loan_id", '^\s*$')) AS BIGINT) AS blanks,
       CAST(count(*) FILTER (WHERE "loan_id" IN ('#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS BIGINT) AS tokens
FROM lms_loan_daily
UNION ALL
SELECT 'lms_loan_daily' AS "table", 'Customer_ID' AS "column",
       CAST(count(*) FILTER (WHERE "Customer_ID" IS NULL) AS BIGINT) AS nulls,
       CAST(count(*) FILTER (WHERE regexp_matches("Customer_ID", '^\s*$')) AS BIGINT) AS blanks,
       CAST(count(*) FILTER (WHERE "Customer_ID" IN ('#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS BIGINT) AS tokens
FROM lms_loan_daily
UNION ALL
SELECT 'lms_loan_daily' AS "table", 'loan_start_date' AS "column",
       CAST(count(*) FILTER (WHERE "loan_start_date" IS NULL) AS BIGINT) AS nulls,
       CAST(count(*) FILTER (WHERE regexp_matches("loan_start_date", '^\s*$')) AS BIGINT) AS blanks,
       CAST(count(*) FILTER (WHERE "loan_start_date" IN ('#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS BIGINT) AS tokens
FROM lms_loan_daily
UNION ALL
SELECT 'lms_loan_daily' AS "table", 'tenure' AS "column",
       CAST(count(*) FILTER (WHERE "tenure" IS NULL) AS BIGINT) AS nulls,
       CAST(count(*) FILTER (WHERE regexp_matches("tenure", '^\s*$')) AS BIGINT) AS blanks,
       CAST(count(*) FILTER (WHERE "tenure" IN ('#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS BIGINT) AS tokens
FROM lms_loan_daily
UNION ALL
SELECT 'lms_loan_daily' AS "table", 'installment_num' AS "column",
       CAST(count(*) FILTER (WHERE "installment_num" IS NULL) AS BIGINT) AS nulls,
       CAST(count(*) FILTER (WHERE regexp_matches("installment_num", '^\s*$')) AS BIGINT) AS blanks,
       CAST(count(*) FILTER (WHERE "installment_num" IN ('#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS BIGINT) AS tokens
FROM lms_loan_daily
UNION ALL
SELECT 'lms_loan_daily' AS "table", 'loan_amt' AS "column",
       CAST(count(*) FILTER (WHERE "loan_amt" IS NULL) AS BIGINT) AS nulls,
       CAST(count(*) FILTER (WHERE regexp_matches("loan_amt", '^\s*$')) AS BIGINT) AS blanks,
       CAST(count(*) FILTER (WHERE "loan_amt" IN ('#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS BIGINT) AS tokens
FROM lms_loan_daily
UNION ALL
SELECT 'lms_loan_daily' AS "table", 'due_amt' AS "column",
       CAST(count(*) FILTER (WHERE "due_amt" IS NULL) AS BIGINT) AS nulls,
       CAST(count(*) FILTER (WHERE regexp_matches("due_amt", '^\s*$')) AS BIGINT) AS blanks,
       CAST(count(*) FILTER (WHERE "due_amt" IN ('#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS BIGINT) AS tokens
FROM lms_loan_daily
UNION ALL
SELECT 'lms_loan_daily' AS "table", 'paid_amt' AS "column",
       CAST(count(*) FILTER (WHERE "paid_amt" IS NULL) AS BIGINT) AS nulls,
       CAST(count(*) FILTER (WHERE regexp_matches("paid_amt", '^\s*$')) AS BIGINT) AS blanks,
       CAST(count(*) FILTER (WHERE "paid_amt" IN ('#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS BIGINT) AS tokens
FROM lms_loan_daily
UNION ALL
SELECT 'lms_loan_daily' AS "table", 'overdue_amt' AS "column",
       CAST(count(*) FILTER (WHERE "overdue_amt" IS NULL) AS BIGINT) AS nulls,
       CAST(count(*) FILTER (WHERE regexp_matches("overdue_amt", '^\s*$')) AS BIGINT) AS blanks,
       CAST(count(*) FILTER (WHERE "overdue_amt" IN ('#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS BIGINT) AS tokens
FROM lms_loan_daily
UNION ALL
SELECT 'lms_loan_daily' AS "table", 'balance' AS "column",
       CAST(count(*) FILTER (WHERE "balance" IS NULL) AS BIGINT) AS nulls,
       CAST(count(*) FILTER (WHERE regexp_matches("balance", '^\s*$')) AS BIGINT) AS blanks,
       CAST(count(*) FILTER (WHERE "balance" IN ('#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS BIGINT) AS tokens
FROM lms_loan_daily
UNION ALL
SELECT 'lms_loan_daily' AS "table", 'mob' AS "column",
       CAST(count(*) FILTER (WHERE "mob" IS NULL) AS BIGINT) AS nulls,
       CAST(count(*) FILTER (WHERE regexp_matches("mob", '^\s*$')) AS BIGINT) AS blanks,
       CAST(count(*) FILTER (WHERE "mob" IN ('#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS BIGINT) AS tokens
FROM lms_loan_daily
UNION ALL
SELECT 'lms_loan_daily' AS "table", 'dpd' AS "column",
       CAST(count(*) FILTER (WHERE "dpd" IS NULL) AS BIGINT) AS nulls,
       CAST(count(*) FILTER (WHERE regexp_matches("dpd", '^\s*$')) AS BIGINT) AS blanks,
       CAST(count(*) FILTER (WHERE "dpd" IN ('#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS BIGINT) AS tokens
FROM lms_loan_daily
UNION ALL
SELECT 'lms_loan_daily' AS "table", 'snapshot_date' AS "column",
       CAST(count(*) FILTER (WHERE "snapshot_date" IS NULL) AS BIGINT) AS nulls,
       CAST(count(*) FILTER (WHERE regexp_matches("snapshot_date", '^\s*$')) AS BIGINT) AS blanks,
       CAST(count(*) FILTER (WHERE "snapshot_date" IN ('#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS BIGINT) AS tokens
FROM lms_loan_daily
