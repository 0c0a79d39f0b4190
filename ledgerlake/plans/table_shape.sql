-- Shape of each raw source: rows, column count, names and types.
SELECT 'features_attributes' AS "table", CAST(count(*) AS BIGINT) AS rows, 7 AS columns,
       ['Customer_ID', 'Name', 'Age', 'SSN', 'Occupation', 'snapshot_date', 'received_at'] AS column_names,
       ['string', 'string', 'string', 'string', 'string', 'string', 'timestamp'] AS column_types
FROM features_attributes
UNION ALL
SELECT 'features_financials' AS "table", CAST(count(*) AS BIGINT) AS rows, 23 AS columns,
       ['Customer_ID', 'Annual_Income', 'Monthly_Inhand_Salary', 'Num_Bank_Accounts', 'Num_Credit_Card', 'Interest_Rate', 'Num_of_Loan', 'Type_of_Loan', 'Delay_from_due_date', 'Num_of_Delayed_Payment', 'Changed_Credit_Limit', 'Num_Credit_Inquiries', 'Credit_Mix', 'Outstanding_Debt', 'Credit_Utilization_Ratio', 'Credit_History_Age', 'Payment_of_Min_Amount', 'Total_EMI_per_month', 'Amount_invested_monthly', 'Payment_Behaviour', 'Monthly_Balance', 'snapshot_date', 'received_at'] AS column_names,
       ['string', 'string', 'string', 'string', 'string', 'string', 'string', 'string', 'string', 'string', 'string', 'string', 'string', 'string', 'string', 'string', 'string', 'string', 'string', 'string', 'string', 'string', 'timestamp'] AS column_types
FROM features_financials
UNION ALL
SELECT 'feature_clickstream' AS "table", CAST(count(*) AS BIGINT) AS rows, 23 AS columns,
       ['fe_1', 'fe_2', 'fe_3', 'fe_4', 'fe_5', 'fe_6', 'fe_7', 'fe_8', 'fe_9', 'fe_10', 'fe_11', 'fe_12', 'fe_13', 'fe_14', 'fe_15', 'fe_16', 'fe_17', 'fe_18', 'fe_19', 'fe_20', 'Customer_ID', 'snapshot_date', 'received_at'] AS column_names,
       ['string', 'string', 'string', 'string', 'string', 'string', 'string', 'string', 'string', 'string', 'string', 'string', 'string', 'string', 'string', 'string', 'string', 'string', 'string', 'string', 'string', 'string', 'timestamp'] AS column_types
FROM feature_clickstream
UNION ALL
SELECT 'lms_loan_daily' AS "table", CAST(count(*) AS BIGINT) AS rows, 14 AS columns,
       ['loan_id', 'Customer_ID', 'loan_start_date', 'tenure', 'installment_num', 'loan_amt', 'due_amt', 'paid_amt', 'overdue_amt', 'balance', 'mob', 'dpd', 'snapshot_date', 'received_at'] AS column_names,
       ['string', 'string', 'string', 'string', 'string', 'string', 'string', 'string', 'string', 'string', 'string', 'string', 'string', 'timestamp'] AS column_types
FROM lms_loan_daily
