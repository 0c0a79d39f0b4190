-- Position, type, rows, nulls and distinct values of every raw column.
SELECT 'features_attributes' AS "table", 'Customer_ID' AS "column", 1 AS position, 'string' AS type,
       CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE "Customer_ID" IS NULL) AS BIGINT) AS nulls,
       CAST(count(DISTINCT "Customer_ID") AS BIGINT) AS "distinct"
FROM features_attributes
UNION ALL
SELECT 'features_attributes' AS "table", 'Name' AS "column", 2 AS position, 'string' AS type,
       CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE "Name" IS NULL) AS BIGINT) AS nulls,
       CAST(count(DISTINCT "Name") AS BIGINT) AS "distinct"
FROM features_attributes
UNION ALL
SELECT 'features_attributes' AS "table", 'Age' AS "column", 3 AS position, 'string' AS type,
       CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE "Age" IS NULL) AS BIGINT) AS nulls,
       CAST(count(DISTINCT "Age") AS BIGINT) AS "distinct"
FROM features_attributes
UNION ALL
SELECT 'features_attributes' AS "table", 'SSN' AS "column", 4 AS position, 'string' AS type,
       CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE "SSN" IS NULL) AS BIGINT) AS nulls,
       CAST(count(DISTINCT "SSN") AS BIGINT) AS "distinct"
FROM features_attributes
UNION ALL
SELECT 'features_attributes' AS "table", 'Occupation' AS "column", 5 AS position, 'string' AS type,
       CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE "Occupation" IS NULL) AS BIGINT) AS nulls,
       CAST(count(DISTINCT "Occupation") AS BIGINT) AS "distinct"
FROM features_attributes
UNION ALL
SELECT 'features_attributes' AS "table", 'snapshot_date' AS "column", 6 AS position, 'string' AS type,
       CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE "snapshot_date" IS NULL) AS BIGINT) AS nulls,
       CAST(count(DISTINCT "snapshot_date") AS BIGINT) AS "distinct"
FROM features_attributes
UNION ALL
SELECT 'features_attributes' AS "table", 'received_at' AS "column", 7 AS position, 'timestamp' AS type,
       CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE "received_at" IS NULL) AS BIGINT) AS nulls,
       CAST(count(DISTINCT "received_at") AS BIGINT) AS "distinct"
FROM features_attributes
UNION ALL
SELECT 'features_financials' AS "table", 'Customer_ID' AS "column", 1 AS position, 'string' AS type,
       CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE "Customer_ID" IS NULL) AS BIGINT) AS nulls,
       CAST(count(DISTINCT "Customer_ID") AS BIGINT) AS "distinct"
FROM features_financials
UNION ALL
SELECT 'features_financials' AS "table", 'Annual_Income' AS "column", 2 AS position, 'string' AS type,
       CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE "Annual_Income" IS NULL) AS BIGINT) AS nulls,
       CAST(count(DISTINCT "Annual_Income") AS BIGINT) AS "distinct"
FROM features_financials
UNION ALL
SELECT 'features_financials' AS "table", 'Monthly_Inhand_Salary' AS "column", 3 AS position, 'string' AS type,
       CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE "Monthly_Inhand_Salary" IS NULL) AS BIGINT) AS nulls,
       CAST(count(DISTINCT "Monthly_Inhand_Salary") AS BIGINT) AS "distinct"
FROM features_financials
UNION ALL
SELECT 'features_financials' AS "table", 'Num_Bank_Accounts' AS "column", 4 AS position, 'string' AS type,
       CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE "Num_Bank_Accounts" IS NULL) AS BIGINT) AS nulls,
       CAST(count(DISTINCT "Num_Bank_Accounts") AS BIGINT) AS "distinct"
FROM features_financials
UNION ALL
SELECT 'features_financials' AS "table", 'Num_Credit_Card' AS "column", 5 AS position, 'string' AS type,
       CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE "Num_Credit_Card" IS NULL) AS BIGINT) AS nulls,
       CAST(count(DISTINCT "Num_Credit_Card") AS BIGINT) AS "distinct"
FROM features_financials
UNION ALL
SELECT 'features_financials' AS "table", 'Interest_Rate' AS "column", 6 AS position, 'string' AS type,
       CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE "Interest_Rate" IS NULL) AS BIGINT) AS nulls,
       CAST(count(DISTINCT "Interest_Rate") AS BIGINT) AS "distinct"
FROM features_financials
UNION ALL
SELECT 'features_financials' AS "table", 'Num_of_Loan' AS "column", 7 AS position, 'string' AS type,
       CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE "Num_of_Loan" IS NULL) AS BIGINT) AS nulls,
       CAST(count(DISTINCT "Num_of_Loan") AS BIGINT) AS "distinct"
FROM features_financials
UNION ALL
SELECT 'features_financials' AS "table", 'Type_of_Loan' AS "column", 8 AS position, 'string' AS type,
       CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE "Type_of_Loan" IS NULL) AS BIGINT) AS nulls,
       CAST(count(DISTINCT "Type_of_Loan") AS BIGINT) AS "distinct"
FROM features_financials
UNION ALL
SELECT 'features_financials' AS "table", 'Delay_from_due_date' AS "column", 9 AS position, 'string' AS type,
       CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE "Delay_from_due_date" IS NULL) AS BIGINT) AS nulls,
       CAST(count(DISTINCT "Delay_from_due_date") AS BIGINT) AS "distinct"
FROM features_financials
UNION ALL
SELECT 'features_financials' AS "table", 'Num_of_Delayed_Payment' AS "column", 10 AS position, 'string' AS type,
       CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE "Num_of_Delayed_Payment" IS NULL) AS BIGINT) AS nulls,
       CAST(count(DISTINCT "Num_of_Delayed_Payment") AS BIGINT) AS "distinct"
FROM features_financials
UNION ALL
SELECT 'features_financials' AS "table", 'Changed_Credit_Limit' AS "column", 11 AS position, 'string' AS type,
       CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE "Changed_Credit_Limit" IS NULL) AS BIGINT) AS nulls,
       CAST(count(DISTINCT "Changed_Credit_Limit") AS BIGINT) AS "distinct"
FROM features_financials
UNION ALL
SELECT 'features_financials' AS "table", 'Num_Credit_Inquiries' AS "column", 12 AS position, 'string' AS type,
       CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE "Num_Credit_Inquiries" IS NULL) AS BIGINT) AS nulls,
       CAST(count(DISTINCT "Num_Credit_Inquiries") AS BIGINT) AS "distinct"
FROM features_financials
UNION ALL
SELECT 'features_financials' AS "table", 'Credit_Mix' AS "column", 13 AS position, 'string' AS type,
       CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE "Credit_Mix" IS NULL) AS BIGINT) AS nulls,
       CAST(count(DISTINCT "Credit_Mix") AS BIGINT) AS "distinct"
FROM features_financials
UNION ALL
SELECT 'features_financials' AS "table", 'Outstanding_Debt' AS "column", 14 AS position, 'string' AS type,
       CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE "Outstanding_Debt" IS NULL) AS BIGINT) AS nulls,
       CAST(count(DISTINCT "Outstanding_Debt") AS BIGINT) AS "distinct"
FROM features_financials
UNION ALL
SELECT 'features_financials' AS "table", 'Credit_Utilization_Ratio' AS "column", 15 AS position, 'string' AS type,
       CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE "Credit_Utilization_Ratio" IS NULL) AS BIGINT) AS nulls,
       CAST(count(DISTINCT "Credit_Utilization_Ratio") AS BIGINT) AS "distinct"
FROM features_financials
UNION ALL
SELECT 'features_financials' AS "table", 'Credit_History_Age' AS "column", 16 AS position, 'string' AS type,
       CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE "Credit_History_Age" IS NULL) AS BIGINT) AS nulls,
       CAST(count(DISTINCT "Credit_History_Age") AS BIGINT) AS "distinct"
FROM features_financials
UNION ALL
SELECT 'features_financials' AS "table", 'Payment_of_Min_Amount' AS "column", 17 AS position, 'string' AS type,
       CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE "Payment_of_Min_Amount" IS NULL) AS BIGINT) AS nulls,
       CAST(count(DISTINCT "Payment_of_Min_Amount") AS BIGINT) AS "distinct"
FROM features_financials
UNION ALL
SELECT 'features_financials' AS "table", 'Total_EMI_per_month' AS "column", 18 AS position, 'string' AS type,
       CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE "Total_EMI_per_month" IS NULL) AS BIGINT) AS nulls,
       CAST(count(DISTINCT "Total_EMI_per_month") AS BIGINT) AS "distinct"
FROM features_financials
UNION ALL
SELECT 'features_financials' AS "table", 'Amount_invested_monthly' AS "column", 19 AS position, 'string' AS type,
       CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE "Amount_invested_monthly" IS NULL) AS BIGINT) AS nulls,
       CAST(count(DISTINCT "Amount_invested_monthly") AS BIGINT) AS "distinct"
FROM features_financials
UNION ALL
SELECT 'features_financials' AS "table", 'Payment_Behaviour' AS "column", 20 AS position, 'string' AS type,
       CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE "Payment_Behaviour" IS NULL) AS BIGINT) AS nulls,
       CAST(count(DISTINCT "Payment_Behaviour") AS BIGINT) AS "distinct"
FROM features_financials
UNION ALL
SELECT 'features_financials' AS "table", 'Monthly_Balance' AS "column", 21 AS position, 'string' AS type,
       CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE "Monthly_Balance" IS NULL) AS BIGINT) AS nulls,
       CAST(count(DISTINCT "Monthly_Balance") AS BIGINT) AS "distinct"
FROM features_financials
UNION ALL
SELECT 'features_financials' AS "table", 'snapshot_date' AS "column", 22 AS position, 'string' AS type,
       CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE "snapshot_date" IS NULL) AS BIGINT) AS nulls,
       CAST(count(DISTINCT "snapshot_date") AS BIGINT) AS "distinct"
FROM features_financials
UNION ALL
SELECT 'features_financials' AS "table", 'received_at' AS "column", 23 AS position, 'timestamp' AS type,
       CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE "received_at" IS NULL) AS BIGINT) AS nulls,
       CAST(count(DISTINCT "received_at") AS BIGINT) AS "distinct"
FROM features_financials
UNION ALL
SELECT 'feature_clickstream' AS "table", 'fe_1' AS "column", 1 AS position, 'string' AS type,
       CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE "fe_1" IS NULL) AS BIGINT) AS nulls,
       CAST(count(DISTINCT "fe_1") AS BIGINT) AS "distinct"
FROM feature_clickstream
UNION ALL
SELECT 'feature_clickstream' AS "table", 'fe_2' AS "column", 2 AS position, 'string' AS type,
       CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE "fe_2" IS NULL) AS BIGINT) AS nulls,
       CAST(count(DISTINCT "fe_2") AS BIGINT) AS "distinct"
FROM feature_clickstream
UNION ALL
SELECT 'feature_clickstream' AS "table", 'fe_3' AS "column", 3 AS position, 'string' AS type,
       CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE "fe_3" IS NULL) AS BIGINT) AS nulls,
       CAST(count(DISTINCT "fe_3") AS BIGINT) AS "distinct"
FROM feature_clickstream
UNION ALL
SELECT 'feature_clickstream' AS "table", 'fe_4' AS "column", 4 AS position, 'string' AS type,
       CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE "fe_4" IS NULL) AS BIGINT) AS nulls,
       CAST(count(DISTINCT "fe_4") AS BIGINT) AS "distinct"
FROM feature_clickstream
UNION ALL
SELECT 'feature_clickstream' AS "table", 'fe_5' AS "column", 5 AS position, 'string' AS type,
       CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE "fe_5" IS NULL) AS BIGINT) AS nulls,
       CAST(count(DISTINCT "fe_5") AS BIGINT) AS "distinct"
FROM feature_clickstream
UNION ALL
SELECT 'feature_clickstream' AS "table", 'fe_6' AS "column", 6 AS position, 'string' AS type,
       CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE "fe_6" IS NULL) AS BIGINT) AS nulls,
       CAST(count(DISTINCT "fe_6") AS BIGINT) AS "distinct"
FROM feature_clickstream
UNION ALL
SELECT 'feature_clickstream' AS "table", 'fe_7' AS "column", 7 AS position, 'string' AS type,
       CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE "fe_7" IS NULL) AS BIGINT) AS nulls,
       CAST(count(DISTINCT "fe_7") AS BIGINT) AS "distinct"
FROM feature_clickstream
UNION ALL
SELECT 'feature_clickstream' AS "table", 'fe_8' AS "column", 8 AS position, 'string' AS type,
       CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE "fe_8" IS NULL) AS BIGINT) AS nulls,
       CAST(count(DISTINCT "fe_8") AS BIGINT) AS "distinct"
FROM feature_clickstream
UNION ALL
SELECT 'feature_clickstream' AS "table", 'fe_9' AS "column", 9 AS position, 'string' AS type,
       CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE "fe_9" IS NULL) AS BIGINT) AS nulls,
       CAST(count(DISTINCT "fe_9") AS BIGINT) AS "distinct"
FROM feature_clickstream
UNION ALL
SELECT 'feature_clickstream' AS "table", 'fe_10' AS "column", 10 AS position, 'string' AS type,
       CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE "fe_10" IS NULL) AS BIGINT) AS nulls,
       CAST(count(DISTINCT "fe_10") AS BIGINT) AS "distinct"
FROM feature_clickstream
UNION ALL
SELECT 'feature_clickstream' AS "table", 'fe_11' AS "column", 11 AS position, 'string' AS type,
       CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE "fe_11" IS NULL) AS BIGINT) AS nulls,
       CAST(count(DISTINCT "fe_11") AS BIGINT) AS "distinct"
FROM feature_clickstream
UNION ALL
SELECT 'feature_clickstream' AS "table", 'fe_12' AS "column", 12 AS position, 'string' AS type,
       CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE "fe_12" IS NULL) AS BIGINT) AS nulls,
       CAST(count(DISTINCT "fe_12") AS BIGINT) AS "distinct"
FROM feature_clickstream
UNION ALL
SELECT 'feature_clickstream' AS "table", 'fe_13' AS "column", 13 AS position, 'string' AS type,
       CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE "fe_13" IS NULL) AS BIGINT) AS nulls,
       CAST(count(DISTINCT "fe_13") AS BIGINT) AS "distinct"
FROM feature_clickstream
UNION ALL
SELECT 'feature_clickstream' AS "table", 'fe_14' AS "column", 14 AS position, 'string' AS type,
       CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE "fe_14" IS NULL) AS BIGINT) AS nulls,
       CAST(count(DISTINCT "fe_14") AS BIGINT) AS "distinct"
FROM feature_clickstream
UNION ALL
SELECT 'feature_clickstream' AS "table", 'fe_15' AS "column", 15 AS position, 'string' AS type,
       CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE "fe_15" IS NULL) AS BIGINT) AS nulls,
       CAST(count(DISTINCT "fe_15") AS BIGINT) AS "distinct"
FROM feature_clickstream
UNION ALL
SELECT 'feature_clickstream' AS "table", 'fe_16' AS "column", 16 AS position, 'string' AS type,
       CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE "fe_16" IS NULL) AS BIGINT) AS nulls,
       CAST(count(DISTINCT "fe_16") AS BIGINT) AS "distinct"
FROM feature_clickstream
UNION ALL
SELECT 'feature_clickstream' AS "table", 'fe_17' AS "column", 17 AS position, 'string' AS type,
       CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE "fe_17" IS NULL) AS BIGINT) AS nulls,
       CAST(count(DISTINCT "fe_17") AS BIGINT) AS "distinct"
FROM feature_clickstream
UNION ALL
SELECT 'feature_clickstream' AS "table", 'fe_18' AS "column", 18 AS position, 'string' AS type,
       CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE "fe_18" IS NULL) AS BIGINT) AS nulls,
       CAST(count(DISTINCT "fe_18") AS BIGINT) AS "distinct"
FROM feature_clickstream
UNION ALL
SELECT 'feature_clickstream' AS "table", 'fe_19' AS "column", 19 AS position, 'string' AS type,
       CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE "fe_19" IS NULL) AS BIGINT) AS nulls,
       CAST(count(DISTINCT "fe_19") AS BIGINT) AS "distinct"
FROM feature_clickstream
UNION ALL
SELECT 'feature_clickstream' AS "table", 'fe_20' AS "column", 20 AS position, 'string' AS type,
       CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE "fe_20" IS NULL) AS BIGINT) AS nulls,
       CAST(count(DISTINCT "fe_20") AS BIGINT) AS "distinct"
FROM feature_clickstream
UNION ALL
SELECT 'feature_clickstream' AS "table", 'Customer_ID' AS "column", 21 AS position, 'string' AS type,
       CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE "Customer_ID" IS NULL) AS BIGINT) AS nulls,
       CAST(count(DISTINCT "Customer_ID") AS BIGINT) AS "distinct"
FROM feature_clickstream
UNION ALL
SELECT 'feature_clickstream' AS "table", 'snapshot_date' AS "column", 22 AS position, 'string' AS type,
       CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE "snapshot_date" IS NULL) AS BIGINT) AS nulls,
       CAST(count(DISTINCT "snapshot_date") AS BIGINT) AS "distinct"
FROM feature_clickstream
UNION ALL
SELECT 'feature_clickstream' AS "table", 'received_at' AS "column", 23 AS position, 'timestamp' AS type,
       CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE "received_at" IS NULL) AS BIGINT) AS nulls,
       CAST(count(DISTINCT "received_at") AS BIGINT) AS "distinct"
FROM feature_clickstream
UNION ALL
SELECT 'lms_loan_daily' AS "table", 'loan_id' AS "column", 1 AS position, 'string' AS type,
       CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE "loan_id" IS NULL) AS BIGINT) AS nulls,
       CAST(count(DISTINCT "loan_id") AS BIGINT) AS "distinct"
FROM lms_loan_daily
UNION ALL
SELECT 'lms_loan_daily' AS "table", 'Customer_ID' AS "column", 2 AS position, 'string' AS type,
       CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE "Customer_ID" IS NULL) AS BIGINT) AS nulls,
       CAST(count(DISTINCT "Customer_ID") AS BIGINT) AS "distinct"
FROM lms_loan_daily
UNION ALL
SELECT 'lms_loan_daily' AS "table", 'loan_start_date' AS "column", 3 AS position, 'string' AS type,
       CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE "loan_start_date" IS NULL) AS BIGINT) AS nulls,
       CAST(count(DISTINCT "loan_start_date") AS BIGINT) AS "distinct"
FROM lms_loan_daily
UNION ALL
SELECT 'lms_loan_daily' AS "table", 'tenure' AS "column", 4 AS position, 'string' AS type,
       CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE "tenure" IS NULL) AS BIGINT) AS nulls,
       CAST(count(DISTINCT "tenure") AS BIGINT) AS "distinct"
FROM lms_loan_daily
UNION ALL
SELECT 'lms_loan_daily' AS "table", 'installment_num' AS "column", 5 AS position, 'string' AS type,
       CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE "installment_num" IS NULL) AS BIGINT) AS nulls,
       CAST(count(DISTINCT "installment_num") AS BIGINT) AS "distinct"
FROM lms_loan_daily
UNION ALL
SELECT 'lms_loan_daily' AS "table", 'loan_amt' AS "column", 6 AS position, 'string' AS type,
       CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE "loan_amt" IS NULL) AS BIGINT) AS nulls,
       CAST(count(DISTINCT "loan_amt") AS BIGINT) AS "distinct"
FROM lms_loan_daily
UNION ALL
SELECT 'lms_loan_daily' AS "table", 'due_amt' AS "column", 7 AS position, 'string' AS type,
       CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE "due_amt" IS NULL) AS BIGINT) AS nulls,
       CAST(count(DISTINCT "due_amt") AS BIGINT) AS "distinct"
FROM lms_loan_daily
UNION ALL
SELECT 'lms_loan_daily' AS "table", 'paid_amt' AS "column", 8 AS position, 'string' AS type,
       CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE "paid_amt" IS NULL) AS BIGINT) AS nulls,
       CAST(count(DISTINCT "paid_amt") AS BIGINT) AS "distinct"
FROM lms_loan_daily
UNION ALL
SELECT 'lms_loan_daily' AS "table", 'overdue_amt' AS "column", 9 AS position, 'string' AS type,
       CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE "overdue_amt" IS NULL) AS BIGINT) AS nulls,
       CAST(count(DISTINCT "overdue_amt") AS BIGINT) AS "distinct"
FROM lms_loan_daily
UNION ALL
SELECT 'lms_loan_daily' AS "table", 'balance' AS "column", 10 AS position, 'string' AS type,
       CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE "balance" IS NULL) AS BIGINT) AS nulls,
       CAST(count(DISTINCT "balance") AS BIGINT) AS "distinct"
FROM lms_loan_daily
UNION ALL
SELECT 'lms_loan_daily' AS "table", 'mob' AS "column", 11 AS position, 'string' AS type,
       CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE "mob" IS NULL) AS BIGINT) AS nulls,
       CAST(count(DISTINCT "mob") AS BIGINT) AS "distinct"
FROM lms_loan_daily
UNION ALL
SELECT 'lms_loan_daily' AS "table", 'dpd' AS "column", 12 AS position, 'string' AS type,
       CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE "dpd" IS NULL) AS BIGINT) AS nulls,
       CAST(count(DISTINCT "dpd") AS BIGINT) AS "distinct"
FROM lms_loan_daily
UNION ALL
SELECT 'lms_loan_daily' AS "table", 'snapshot_date' AS "column", 13 AS position, 'string' AS type,
       CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE "snapshot_date" IS NULL) AS BIGINT) AS nulls,
       CAST(count(DISTINCT "snapshot_date") AS BIGINT) AS "distinct"
FROM lms_loan_daily
UNION ALL
SELECT 'lms_loan_daily' AS "table", 'received_at' AS "column", 14 AS position, 'timestamp' AS type,
       CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE "received_at" IS NULL) AS BIGINT) AS nulls,
       CAST(count(DISTINCT "received_at") AS BIGINT) AS "distinct"
FROM lms_loan_daily
