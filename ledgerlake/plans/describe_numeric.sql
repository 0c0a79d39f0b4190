-- Summary statistics of numeric raw columns with interpolated quartiles.
WITH long AS (
SELECT 'features_attributes' AS "table", 'Age' AS "column", CASE WHEN regexp_matches(Age, '^\s*[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?\s*$') THEN TRY_CAST(regexp_replace(Age, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS value FROM features_attributes
UNION ALL
SELECT 'features_financials' AS "table", 'Annual_Income' AS "column", CASE WHEN regexp_matches(Annual_Income, '^\s*[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?\s*$') THEN TRY_CAST(regexp_replace(Annual_Income, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS value FROM features_financials
UNION ALL
SELECT 'features_financials' AS "table", 'Monthly_Inhand_Salary' AS "column", CASE WHEN regexp_matches(Monthly_Inhand_Salary, '^\s*[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?\s*$') THEN TRY_CAST(regexp_replace(Monthly_Inhand_Salary, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS value FROM features_financials
UNION ALL
SELECT 'features_financials' AS "table", 'Num_Bank_Accounts' AS "column", CASE WHEN regexp_matches(Num_Bank_Accounts, '^\s*[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?\s*$') THEN TRY_CAST(regexp_replace(Num_Bank_Accounts, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS value FROM features_financials
UNION ALL
SELECT 'features_financials' AS "table", 'Num_Credit_Card' AS "column", CASE WHEN regexp_matches(Num_Credit_Card, '^\s*[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?\s*$') THEN TRY_CAST(regexp_replace(Num_Credit_Card, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS value FROM features_financials
UNION ALL
SELECT 'features_financials' AS "table", 'Interest_Rate' AS "column", CASE WHEN regexp_matches(Interest_Rate, '^\s*[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?\s*$') THEN TRY_CAST(regexp_replace(Interest_Rate, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS value FROM features_financials
UNION ALL
SELECT 'features_financials' AS "table", 'Num_of_Loan' AS "column", CASE WHEN regexp_matches(Num_of_Loan, '^\s*[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?\s*$') THEN TRY_CAST(regexp_replace(Num_of_Loan, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS value FROM features_financials
UNION ALL
SELECT 'features_financials' AS "table", 'Delay_from_due_date' AS "column", CASE WHEN regexp_matches(Delay_from_due_date, '^\s*[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?\s*$') THEN TRY_CAST(regexp_replace(Delay_from_due_date, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS value FROM features_financials
UNION ALL
SELECT 'features_financials' AS "table", 'Num_of_Delayed_Payment' AS "column", CASE WHEN regexp_matches(Num_of_Delayed_Payment, '^\s*[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?\s*$') THEN TRY_CAST(regexp_replace(Num_of_Delayed_Payment, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS value FROM features_financials
UNION ALL
SELECT 'features_financials' AS "table", 'Changed_Credit_Limit' AS "column", CASE WHEN regexp_matches(Changed_Credit_Limit, '^\s*[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?\s*$') THEN TRY_CAST(regexp_replace(Changed_Credit_Limit, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS value FROM features_financials
UNION ALL
SELECT 'features_financials' AS "table", 'Num_Credit_Inquiries' AS "column", CASE WHEN regexp_matches(Num_Credit_Inquiries, '^\s*[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?\s*$') THEN TRY_CAST(regexp_replace(Num_Credit_Inquiries, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS value FROM features_financials
UNION ALL
SELECT 'features_financials' AS "table", 'Outstanding_Debt' AS "column", CASE WHEN regexp_matches(Outstanding_Debt, '^\s*[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?\s*$') THEN TRY_CAST(regexp_replace(Outstanding_Debt, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS value FROM features_financials
UNION ALL
SELECT 'features_financials' AS "table", 'Credit_Utilization_Ratio' AS "column", CASE WHEN regexp_matches(Credit_Utilization_Ratio, '^\s*[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?\s*$') THEN TRY_CAST(regexp_replace(Credit_Utilization_Ratio, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS value FROM features_financials
UNION ALL
SELECT 'features_financials' AS "table", 'Total_EMI_per_month' AS "column", CASE WHEN regexp_matches(Total_EMI_per_month, '^\s*[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?\s*$') THEN TRY_CAST(regexp_replace(Total_EMI_per_month, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS value FROM features_financials
UNION ALL
SELECT 'features_financials' AS "table", 'Amount_invested_monthly' AS "column", CASE WHEN regexp_matches(Amount_invested_monthly, '^\s*[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?\s*$') THEN TRY_CAST(regexp_replace(Amount_invested_monthly, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS value FROM features_financials
UNION ALL
SELECT 'features_financials' AS "table", 'Monthly_Balance' AS "column", CASE WHEN regexp_matches(Monthly_Balance, '^\s*[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?\s*$') THEN TRY_CAST(regexp_replace(Monthly_Balance, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS value FROM features_financials
UNION ALL
SELECT 'feature_clickstream' AS "table", 'fe_1' AS "column", CASE WHEN regexp_matches(fe_1, '^\s*[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?\s*$') THEN TRY_CAST(regexp_replace(fe_1, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS value FROM feature_clickstream
UNION ALL
SELECT 'feature_clickstream' AS "table", 'fe_2' AS "column", CASE WHEN regexp_matches(fe_2, '^\s*[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?\s*$') THEN TRY_CAST(regexp_replace(fe_2, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS value FROM feature_clickstream
UNION ALL
SELECT 'feature_clickstream' AS "table", 'fe_3' AS "column", CASE WHEN regexp_matches(fe_3, '^\s*[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?\s*$') THEN TRY_CAST(regexp_replace(fe_3, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS value FROM feature_clickstream
UNION ALL
SELECT 'feature_clickstream' AS "table", 'fe_4' AS "column", CASE WHEN regexp_matches(fe_4, '^\s*[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?\s*$') THEN TRY_CAST(regexp_replace(fe_4, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS value FROM feature_clickstream
UNION ALL
SELECT 'feature_clickstream' AS "table", 'fe_5' AS "column", CASE WHEN regexp_matches(fe_5, '^\s*[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?\s*$') THEN TRY_CAST(regexp_replace(fe_5, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS value FROM feature_clickstream
UNION ALL
SELECT 'feature_clickstream' AS "table", 'fe_6' AS "column", CASE WHEN regexp_matches(fe_6, '^\s*[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?\s*$') THEN TRY_CAST(regexp_replace(fe_6, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS value FROM feature_clickstream
UNION ALL
SELECT 'feature_clickstream' AS "table", 'fe_7' AS "column", CASE WHEN regexp_matches(fe_7, '^\s*[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?\s*$') THEN TRY_CAST(regexp_replace(fe_7, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS value FROM feature_clickstream
UNION ALL
SELECT 'feature_clickstream' AS "table", 'fe_8' AS "column", CASE WHEN regexp_matches(fe_8, '^\s*[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?\s*$') THEN TRY_CAST(regexp_replace(fe_8, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS value FROM feature_clickstream
UNION ALL
SELECT 'feature_clickstream' AS "table", 'fe_9' AS "column", CASE WHEN regexp_matches(fe_9, '^\s*[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?\s*$') THEN TRY_CAST(regexp_replace(fe_9, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS value FROM feature_clickstream
UNION ALL
SELECT 'feature_clickstream' AS "table", 'fe_10' AS "column", CASE WHEN regexp_matches(fe_10, '^\s*[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?\s*$') THEN TRY_CAST(regexp_replace(fe_10, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS value FROM feature_clickstream
UNION ALL
SELECT 'feature_clickstream' AS "table", 'fe_11' AS "column", CASE WHEN regexp_matches(fe_11, '^\s*[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?\s*$') THEN TRY_CAST(regexp_replace(fe_11, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS value FROM feature_clickstream
UNION ALL
SELECT 'feature_clickstream' AS "table", 'fe_12' AS "column", CASE WHEN regexp_matches(fe_12, '^\s*[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?\s*$') THEN TRY_CAST(regexp_replace(fe_12, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS value FROM feature_clickstream
UNION ALL
SELECT 'feature_clickstream' AS "table", 'fe_13' AS "column", CASE WHEN regexp_matches(fe_13, '^\s*[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?\s*$') THEN TRY_CAST(regexp_replace(fe_13, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS value FROM feature_clickstream
UNION ALL
SELECT 'feature_clickstream' AS "table", 'fe_14' AS "column", CASE WHEN regexp_matches(fe_14, '^\s*[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?\s*$') THEN TRY_CAST(regexp_replace(fe_14, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS value FROM feature_clickstream
UNION ALL
SELECT 'feature_clickstream' AS "table", 'fe_15' AS "column", CASE WHEN regexp_matches(fe_15, '^\s*[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?\s*$') THEN TRY_CAST(regexp_replace(fe_15, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS value FROM feature_clickstream
UNION ALL
SELECT 'feature_clickstream' AS "table", 'fe_16' AS "column", CASE WHEN regexp_matches(fe_16, '^\s*[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?\s*$') THEN TRY_CAST(regexp_replace(fe_16, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS value FROM feature_clickstream
UNION ALL
SELECT 'feature_clickstream' AS "table", 'fe_17' AS "column", CASE WHEN regexp_matches(fe_17, '^\s*[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?\s*$') THEN TRY_CAST(regexp_replace(fe_17, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS value FROM feature_clickstream
UNION ALL
SELECT 'feature_clickstream' AS "table", 'fe_18' AS "column", CASE WHEN regexp_matches(fe_18, '^\s*[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?\s*$') THEN TRY_CAST(regexp_replace(fe_18, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS value FROM feature_clickstream
UNION ALL
SELECT 'feature_clickstream' AS "table", 'fe_19' AS "column", CASE WHEN regexp_matches(fe_19, '^\s*[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?\s*$') THEN TRY_CAST(regexp_replace(fe_19, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS value FROM feature_clickstream
UNION ALL
SELECT 'feature_clickstream' AS "table", 'fe_20' AS "column", CASE WHEN regexp_matches(fe_20, '^\s*[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?\s*$') THEN TRY_CAST(regexp_replace(fe_20, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS value FROM feature_clickstream
UNION ALL
SELECT 'lms_loan_daily' AS "table", 'tenure' AS "column", CASE WHEN regexp_matches(tenure, '^\s*[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?\s*$') THEN TRY_CAST(regexp_replace(tenure, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS value FROM lms_loan_daily
UNION ALL
SELECT 'lms_loan_daily' AS "table", 'installment_num' AS "column", CASE WHEN regexp_matches(installment_num, '^\s*[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?\s*$') THEN TRY_CAST(regexp_replace(installment_num, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS value FROM lms_loan_daily
UNION ALL
SELECT 'lms_loan_daily' AS "table", 'loan_amt' AS "column", CASE WHEN regexp_matches(loan_amt, '^\s*[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?\s*$') THEN TRY_CAST(regexp_replace(loan_amt, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS value FROM lms_loan_daily
UNION ALL
SELECT 'lms_loan_daily' AS "table", 'due_amt' AS "column", CASE WHEN regexp_matches(due_amt, '^\s*[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?\s*$') THEN TRY_CAST(regexp_replace(due_amt, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS value FROM lms_loan_daily
UNION ALL
SELECT 'lms_loan_daily' AS "table", 'paid_amt' AS "column", CASE WHEN regexp_matches(paid_amt, '^\s*[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?\s*$') THEN TRY_CAST(regexp_replace(paid_amt, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS value FROM lms_loan_daily
UNION ALL
SELECT 'lms_loan_daily' AS "table", 'overdue_amt' AS "column", CASE WHEN regexp_matches(overdue_amt, '^\s*[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?\s*$') THEN TRY_CAST(regexp_replace(overdue_amt, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS value FROM lms_loan_daily
UNION ALL
SELECT 'lms_loan_daily' AS "table", 'balance' AS "column", CASE WHEN regexp_matches(balance, '^\s*[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?\s*$') THEN TRY_CAST(regexp_replace(balance, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS value FROM lms_loan_daily
UNION ALL
SELECT 'lms_loan_daily' AS "table", 'mob' AS "column", CASE WHEN regexp_matches(mob, '^\s*[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?\s*$') THEN TRY_CAST(regexp_replace(mob, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS value FROM lms_loan_daily
UNION ALL
SELECT 'lms_loan_daily' AS "table", 'dpd' AS "column", CASE WHEN regexp_matches(dpd, '^\s*[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?\s*$') THEN TRY_CAST(regexp_replace(dpd, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS value FROM lms_loan_daily
)
SELECT "table", "column", CAST(count(value) AS BIGINT) AS count, avg(value) AS mean,
       stddev_samp(value) AS std, min(value) AS min,
       quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.5) AS q50, quantile_cont(value, 0.75) AS q75,
       max(value) AS max
FROM long
GROUP BY "table", "column"
