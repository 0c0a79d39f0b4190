-- Null cells per raw table and column.
SELECT 'features_attributes' AS "table", 'Customer_ID' AS "column", CAST(count(*) FILTER (WHERE "Customer_ID" IS NULL) AS BIGINT) AS nulls FROM features_attributes
UNION ALL
SELECT 'features_attributes' AS "table", 'Name' AS "column", CAST(count(*) FILTER (WHERE "Name" IS NULL) AS BIGINT) AS nulls FROM features_attributes
UNION ALL
SELECT 'features_attributes' AS "table", 'Age' AS "column", CAST(count(*) FILTER (WHERE "Age" IS NULL) AS BIGINT) AS nulls FROM features_attributes
UNION ALL
SELECT 'features_attributes' AS "table", 'SSN' AS "column", CAST(count(*) FILTER (WHERE "SSN" IS NULL) AS BIGINT) AS nulls FROM features_attributes
UNION ALL
SELECT 'features_attributes' AS "table", 'Occupation' AS "column", CAST(count(*) FILTER (WHERE "Occupation" IS NULL) AS BIGINT) AS nulls FROM features_attributes
UNION ALL
SELECT 'features_attributes' AS "table", 'snapshot_date' AS "column", CAST(count(*) FILTER (WHERE "snapshot_date" IS NULL) AS BIGINT) AS nulls FROM features_attributes
UNION ALL
SELECT 'features_attributes' AS "table", 'received_at' AS "column", CAST(count(*) FILTER (WHERE "received_at" IS NULL) AS BIGINT) AS nulls FROM features_attributes
UNION ALL
SELECT 'features_financials' AS "table", 'Customer_ID' AS "column", CAST(count(*) FILTER (WHERE "Customer_ID" IS NULL) AS BIGINT) AS nulls FROM features_financials
UNION ALL
SELECT 'features_financials' AS "table", 'Annual_Income' AS "column", CAST(count(*) FILTER (WHERE "Annual_Income" IS NULL) AS BIGINT) AS nulls FROM features_financials
UNION ALL
SELECT 'features_financials' AS "table", 'Monthly_Inhand_Salary' AS "column", CAST(count(*) FILTER (WHERE "Monthly_Inhand_Salary" IS NULL) AS BIGINT) AS nulls FROM features_financials
UNION ALL
SELECT 'features_financials' AS "table", 'Num_Bank_Accounts' AS "column", CAST(count(*) FILTER (WHERE "Num_Bank_Accounts" IS NULL) AS BIGINT) AS nulls FROM features_financials
UNION ALL
SELECT 'features_financials' AS "table", 'Num_Credit_Card' AS "column", CAST(count(*) FILTER (WHERE "Num_Credit_Card" IS NULL) AS BIGINT) AS nulls FROM features_financials
UNION ALL
SELECT 'features_financials' AS "table", 'Interest_Rate' AS "column", CAST(count(*) FILTER (WHERE "Interest_Rate" IS NULL) AS BIGINT) AS nulls FROM features_financials
UNION ALL
SELECT 'features_financials' AS "table", 'Num_of_Loan' AS "column", CAST(count(*) FILTER (WHERE "Num_of_Loan" IS NULL) AS BIGINT) AS nulls FROM features_financials
UNION ALL
SELECT 'features_financials' AS "table", 'Type_of_Loan' AS "column", CAST(count(*) FILTER (WHERE "Type_of_Loan" IS NULL) AS BIGINT) AS nulls FROM features_financials
UNION ALL
SELECT 'features_financials' AS "table", 'Delay_from_due_date' AS "column", CAST(count(*) FILTER (WHERE "Delay_from_due_date" IS NULL) AS BIGINT) AS nulls FROM features_financials
UNION ALL
SELECT 'features_financials' AS "table", 'Num_of_Delayed_Payment' AS "column", CAST(count(*) FILTER (WHERE "Num_of_Delayed_Payment" IS NULL) AS BIGINT) AS nulls FROM features_financials
UNION ALL
SELECT 'features_financials' AS "table", 'Changed_Credit_Limit' AS "column", CAST(count(*) FILTER (WHERE "Changed_Credit_Limit" IS NULL) AS BIGINT) AS nulls FROM features_financials
UNION ALL
SELECT 'features_financials' AS "table", 'Num_Credit_Inquiries' AS "column", CAST(count(*) FILTER (WHERE "Num_Credit_Inquiries" IS NULL) AS BIGINT) AS nulls FROM features_financials
UNION ALL
SELECT 'features_financials' AS "table", 'Credit_Mix' AS "column", CAST(count(*) FILTER (WHERE "Credit_Mix" IS NULL) AS BIGINT) AS nulls FROM features_financials
UNION ALL
SELECT 'features_financials' AS "table", 'Outstanding_Debt' AS "column", CAST(count(*) FILTER (WHERE "Outstanding_Debt" IS NULL) AS BIGINT) AS nulls FROM features_financials
UNION ALL
SELECT 'features_financials' AS "table", 'Credit_Utilization_Ratio' AS "column", CAST(count(*) FILTER (WHERE "Credit_Utilization_Ratio" IS NULL) AS BIGINT) AS nulls FROM features_financials
UNION ALL
SELECT 'features_financials' AS "table", 'Credit_History_Age' AS "column", CAST(count(*) FILTER (WHERE "Credit_History_Age" IS NULL) AS BIGINT) AS nulls FROM features_financials
UNION ALL
SELECT 'features_financials' AS "table", 'Payment_of_Min_Amount' AS "column", CAST(count(*) FILTER (WHERE "Payment_of_Min_Amount" IS NULL) AS BIGINT) AS nulls FROM features_financials
UNION ALL
SELECT 'features_financials' AS "table", 'Total_EMI_per_month' AS "column", CAST(count(*) FILTER (WHERE "Total_EMI_per_month" IS NULL) AS BIGINT) AS nulls FROM features_financials
UNION ALL
SELECT 'features_financials' AS "table", 'Amount_invested_monthly' AS "column", CAST(count(*) FILTER (WHERE "Amount_invested_monthly" IS NULL) AS BIGINT) AS nulls FROM features_financials
UNION ALL
SELECT 'features_financials' AS "table", 'Payment_Behaviour' AS "column", CAST(count(*) FILTER (WHERE "Payment_Behaviour" IS NULL) AS BIGINT) AS nulls FROM features_financials
UNION ALL
SELECT 'features_financials' AS "table", 'Monthly_Balance' AS "column", CAST(count(*) FILTER (WHERE "Monthly_Balance" IS NULL) AS BIGINT) AS nulls FROM features_financials
UNION ALL
SELECT 'features_financials' AS "table", 'snapshot_date' AS "column", CAST(count(*) FILTER (WHERE "snapshot_date" IS NULL) AS BIGINT) AS nulls FROM features_financials
UNION ALL
SELECT 'features_financials' AS "table", 'received_at' AS "column", CAST(count(*) FILTER (WHERE "received_at" IS NULL) AS BIGINT) AS nulls FROM features_financials
UNION ALL
SELECT 'feature_clickstream' AS "table", 'fe_1' AS "column", CAST(count(*) FILTER (WHERE "fe_1" IS NULL) AS BIGINT) AS nulls FROM feature_clickstream
UNION ALL
SELECT 'feature_clickstream' AS "table", 'fe_2' AS "column", CAST(count(*) FILTER (WHERE "fe_2" IS NULL) AS BIGINT) AS nulls FROM feature_clickstream
UNION ALL
SELECT 'feature_clickstream' AS "table", 'fe_3' AS "column", CAST(count(*) FILTER (WHERE "fe_3" IS NULL) AS BIGINT) AS nulls FROM feature_clickstream
UNION ALL
SELECT 'feature_clickstream' AS "table", 'fe_4' AS "column", CAST(count(*) FILTER (WHERE "fe_4" IS NULL) AS BIGINT) AS nulls FROM feature_clickstream
UNION ALL
SELECT 'feature_clickstream' AS "table", 'fe_5' AS "column", CAST(count(*) FILTER (WHERE "fe_5" IS NULL) AS BIGINT) AS nulls FROM feature_clickstream
UNION ALL
SELECT 'feature_clickstream' AS "table", 'fe_6' AS "column", CAST(count(*) FILTER (WHERE "fe_6" IS NULL) AS BIGINT) AS nulls FROM feature_clickstream
UNION ALL
SELECT 'feature_clickstream' AS "table", 'fe_7' AS "column", CAST(count(*) FILTER (WHERE "fe_7" IS NULL) AS BIGINT) AS nulls FROM feature_clickstream
UNION ALL
SELECT 'feature_clickstream' AS "table", 'fe_8' AS "column", CAST(count(*) FILTER (WHERE "fe_8" IS NULL) AS BIGINT) AS nulls FROM feature_clickstream
UNION ALL
SELECT 'feature_clickstream' AS "table", 'fe_9' AS "column", CAST(count(*) FILTER (WHERE "fe_9" IS NULL) AS BIGINT) AS nulls FROM feature_clickstream
UNION ALL
SELECT 'feature_clickstream' AS "table", 'fe_10' AS "column", CAST(count(*) FILTER (WHERE "fe_10" IS NULL) AS BIGINT) AS nulls FROM feature_clickstream
UNION ALL
SELECT 'feature_clickstream' AS "table", 'fe_11' AS "column", CAST(count(*) FILTER (WHERE "fe_11" IS NULL) AS BIGINT) AS nulls FROM feature_clickstream
UNION ALL
SELECT 'feature_clickstream' AS "table", 'fe_12' AS "column", CAST(count(*) FILTER (WHERE "fe_12" IS NULL) AS BIGINT) AS nulls FROM feature_clickstream
UNION ALL
SELECT 'feature_clickstream' AS "table", 'fe_13' AS "column", CAST(count(*) FILTER (WHERE "fe_13" IS NULL) AS BIGINT) AS nulls FROM feature_clickstream
UNION ALL
SELECT 'feature_clickstream' AS "table", 'fe_14' AS "column", CAST(count(*) FILTER (WHERE "fe_14" IS NULL) AS BIGINT) AS nulls FROM feature_clickstream
UNION ALL
SELECT 'feature_clickstream' AS "table", 'fe_15' AS "column", CAST(count(*) FILTER (WHERE "fe_15" IS NULL) AS BIGINT) AS nulls FROM feature_clickstream
UNION ALL
SELECT 'feature_clickstream' AS "table", 'fe_16' AS "column", CAST(count(*) FILTER (WHERE "fe_16" IS NULL) AS BIGINT) AS nulls FROM feature_clickstream
UNION ALL
SELECT 'feature_clickstream' AS "table", 'fe_17' AS "column", CAST(count(*) FILTER (WHERE "fe_17" IS NULL) AS BIGINT) AS nulls FROM feature_clickstream
UNION ALL
SELECT 'feature_clickstream' AS "table", 'fe_18' AS "column", CAST(count(*) FILTER (WHERE "fe_18" IS NULL) AS BIGINT) AS nulls FROM feature_clickstream
UNION ALL
SELECT 'feature_clickstream' AS "table", 'fe_19' AS "column", CAST(count(*) FILTER (WHERE "fe_19" IS NULL) AS BIGINT) AS nulls FROM feature_clickstream
UNION ALL
SELECT 'feature_clickstream' AS "table", 'fe_20' AS "column", CAST(count(*) FILTER (WHERE "fe_20" IS NULL) AS BIGINT) AS nulls FROM feature_clickstream
UNION ALL
SELECT 'feature_clickstream' AS "table", 'Customer_ID' AS "column", CAST(count(*) FILTER (WHERE "Customer_ID" IS NULL) AS BIGINT) AS nulls FROM feature_clickstream
UNION ALL
SELECT 'feature_clickstream' AS "table", 'snapshot_date' AS "column", CAST(count(*) FILTER (WHERE "snapshot_date" IS NULL) AS BIGINT) AS nulls FROM feature_clickstream
UNION ALL
SELECT 'feature_clickstream' AS "table", 'received_at' AS "column", CAST(count(*) FILTER (WHERE "received_at" IS NULL) AS BIGINT) AS nulls FROM feature_clickstream
UNION ALL
SELECT 'lms_loan_daily' AS "table", 'loan_id' AS "column", CAST(count(*) FILTER (WHERE "loan_id" IS NULL) AS BIGINT) AS nulls FROM lms_loan_daily
UNION ALL
SELECT 'lms_loan_daily' AS "table", 'Customer_ID' AS "column", CAST(count(*) FILTER (WHERE "Customer_ID" IS NULL) AS BIGINT) AS nulls FROM lms_loan_daily
UNION ALL
SELECT 'lms_loan_daily' AS "table", 'loan_start_date' AS "column", CAST(count(*) FILTER (WHERE "loan_start_date" IS NULL) AS BIGINT) AS nulls FROM lms_loan_daily
UNION ALL
SELECT 'lms_loan_daily' AS "table", 'tenure' AS "column", CAST(count(*) FILTER (WHERE "tenure" IS NULL) AS BIGINT) AS nulls FROM lms_loan_daily
UNION ALL
SELECT 'lms_loan_daily' AS "table", 'installment_num' AS "column", CAST(count(*) FILTER (WHERE "installment_num" IS NULL) AS BIGINT) AS nulls FROM lms_loan_daily
UNION ALL
SELECT 'lms_loan_daily' AS "table", 'loan_amt' AS "column", CAST(count(*) FILTER (WHERE "loan_amt" IS NULL) AS BIGINT) AS nulls FROM lms_loan_daily
UNION ALL
SELECT 'lms_loan_daily' AS "table", 'due_amt' AS "column", CAST(count(*) FILTER (WHERE "due_amt" IS NULL) AS BIGINT) AS nulls FROM lms_loan_daily
UNION ALL
SELECT 'lms_loan_daily' AS "table", 'paid_amt' AS "column", CAST(count(*) FILTER (WHERE "paid_amt" IS NULL) AS BIGINT) AS nulls FROM lms_loan_daily
UNION ALL
SELECT 'lms_loan_daily' AS "table", 'overdue_amt' AS "column", CAST(count(*) FILTER (WHERE "overdue_amt" IS NULL) AS BIGINT) AS nulls FROM lms_loan_daily
UNION ALL
SELECT 'lms_loan_daily' AS "table", 'balance' AS "column", CAST(count(*) FILTER (WHERE "balance" IS NULL) AS BIGINT) AS nulls FROM lms_loan_daily
UNION ALL
SELECT 'lms_loan_daily' AS "table", 'mob' AS "column", CAST(count(*) FILTER (WHERE "mob" IS NULL) AS BIGINT) AS nulls FROM lms_loan_daily
UNION ALL
SELECT 'lms_loan_daily' AS "table", 'dpd' AS "column", CAST(count(*) FILTER (WHERE "dpd" IS NULL) AS BIGINT) AS nulls FROM lms_loan_daily
UNION ALL
SELECT 'lms_loan_daily' AS "table", 'snapshot_date' AS "column", CAST(count(*) FILTER (WHERE "snapshot_date" IS NULL) AS BIGINT) AS nulls FROM lms_loan_daily
UNION ALL
SELECT 'lms_loan_daily' AS "table", 'received_at' AS "column", CAST(count(*) FILTER (WHERE "received_at" IS NULL) AS BIGINT) AS nulls FROM lms_loan_daily
