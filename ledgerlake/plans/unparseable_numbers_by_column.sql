-- Values of numeric raw columns that are not numbers, before and after deleting underscores.
SELECT 'features_attributes' AS "table", 'Age' AS "column", CAST(count("Age") AS BIGINT) AS non_null,
       CAST(count(*) FILTER (WHERE "Age" IS NOT NULL AND NOT regexp_matches("Age", '^\s*[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?\s*$')) AS BIGINT) AS unparseable,
       CAST(count(*) FILTER (WHERE "Age" IS NOT NULL AND NOT regexp_matches(replace("Age", '_', ''), '^\s*[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?\s*$')) AS BIGINT) AS unparseable_after_cleaning
FROM features_attributes
UNION ALL
SELECT 'features_financials' AS "table", 'Annual_Income' AS "column", CAST(count("Annual_Income") AS BIGINT) AS non_null,
       CAST(count(*) FILTER (WHERE "Annual_Income" IS NOT NULL AND NOT regexp_matches("Annual_Income", '^\s*[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?\s*$')) AS BIGINT) AS unparseable,
       CAST(count(*) FILTER (WHERE "Annual_Income" IS NOT NULL AND NOT regexp_matches(replace("Annual_Income", '_', ''), '^\s*[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?\s*$')) AS BIGINT) AS unparseable_after_cleaning
FROM features_financials
UNION ALL
SELECT 'features_financials' AS "table", 'Monthly_Inhand_Salary' AS "column", CAST(count("Monthly_Inhand_Salary") AS BIGINT) AS non_null,
       CAST(count(*) FILTER (WHERE "Monthly_Inhand_Salary" IS NOT NULL AND NOT regexp_matches("Monthly_Inhand_Salary", '^\s*[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?\s*$')) AS BIGINT) AS unparseable,
       CAST(count(*) FILTER (WHERE "Monthly_Inhand_Salary" IS NOT NULL AND NOT regexp_matches(replace("Monthly_Inhand_Salary", '_', ''), '^\s*[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?\s*$')) AS BIGINT) AS unparseable_after_cleaning
FROM features_financials
UNION ALL
SELECT 'features_financials' AS "table", 'Num_Bank_Accounts' AS "column", CAST(count("Num_Bank_Accounts") AS BIGINT) AS non_null,
       CAST(count(*) FILTER (WHERE "Num_Bank_Accounts" IS NOT NULL AND NOT regexp_matches("Num_Bank_Accounts", '^\s*[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?\s*$')) AS BIGINT) AS unparseable,
       CAST(count(*) FILTER (WHERE "Num_Bank_Accounts" IS NOT NULL AND NOT regexp_matches(replace("Num_Bank_Accounts", '_', ''), '^\s*[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?\s*$')) AS BIGINT) AS unparseable_after_cleaning
FROM features_financials
UNION ALL
SELECT 'features_financials' AS "table", 'Num_Credit_Card' AS "column", CAST(count("Num_Credit_Card") AS BIGINT) AS non_null,
       CAST(count(*) FILTER (WHERE "Num_Credit_Card" IS NOT NULL AND NOT regexp_matches("Num_Credit_Card", '^\s*[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?\s*$')) AS BIGINT) AS unparseable,
       CAST(count(*) FILTER (WHERE "Num_Credit_Card" IS NOT NULL AND NOT regexp_matches(replace("Num_Credit_Card", '_', ''), '^\s*[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?\s*$')) AS BIGINT) AS unparseable_after_cleaning
FROM features_financials
UNION ALL
SELECT 'features_financials' AS "table", 'Interest_Rate' AS "column", CAST(count("Interest_Rate") AS BIGINT) AS non_null,
       CAST(count(*) FILTER (WHERE "Interest_Rate" IS NOT NULL AND NOT regexp_matches("Interest_Rate", '^\s*[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?\s*$')) AS BIGINT) AS unparseable,
       CAST(count(*) FILTER (WHERE "Interest_Rate" IS NOT NULL AND NOT regexp_matches(replace("Interest_Rate", '_', ''), '^\s*[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?\s*$')) AS BIGINT) AS unparseable_after_cleaning
FROM features_financials
UNION ALL
SELECT 'features_financials' AS "table", 'Num_of_Loan' AS "column", CAST(count("Num_of_Loan") AS BIGINT) AS non_null,
       CAST(count(*) FILTER (WHERE "Num_of_Loan" IS NOT NULL AND NOT regexp_matches("Num_of_Loan", '^\s*[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?\s*$')) AS BIGINT) AS unparseable,
       CAST(count(*) FILTER (WHERE "Num_of_Loan" IS NOT NULL AND NOT regexp_matches(replace("Num_of_Loan", '_', ''), '^\s*[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?\s*$')) AS BIGINT) AS unparseable_after_cleaning
FROM features_financials
UNION ALL
SELECT 'features_financials' AS "table", 'Delay_from_due_date' AS "column", CAST(count("Delay_from_due_date") AS BIGINT) AS non_null,
       CAST(count(*) FILTER (WHERE "Delay_from_due_date" IS NOT NULL AND NOT regexp_matches("Delay_from_due_date", '^\s*[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?\s*$')) AS BIGINT) AS unparseable,
       CAST(count(*) FILTER (WHERE "Delay_from_due_date" IS NOT NULL AND NOT regexp_matches(replace("Delay_from_due_date", '_', ''), '^\s*[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?\s*$')) AS BIGINT) AS unparseable_after_cleaning
FROM features_financials
UNION ALL
SELECT 'features_financials' AS "table", 'Num_of_Delayed_Payment' AS "column", CAST(count("Num_of_Delayed_Payment") AS BIGINT) AS non_null,
       CAST(count(*) FILTER (WHERE "Num_of_Delayed_Payment" IS NOT NULL AND NOT regexp_matches("Num_of_Delayed_Payment", '^\s*[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?\s*$')) AS BIGINT) AS unparseable,
       CAST(count(*) FILTER (WHERE "Num_of_Delayed_Payment" IS NOT NULL AND NOT regexp_matches(replace("Num_of_Delayed_Payment", '_', ''), '^\s*[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?\s*$')) AS BIGINT) AS unparseable_after_cleaning
FROM features_financials
UNION ALL
SELECT 'features_financials' AS "table", 'Changed_Credit_Limit' AS "column", CAST(count("Changed_Credit_Limit") AS BIGINT) AS non_null,
       CAST(count(*) FILTER (WHERE "Changed_Credit_Limit" IS NOT NULL AND NOT regexp_matches("Changed_Credit_Limit", '^\s*[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?\s*$')) AS BIGINT) AS unparseable,
       CAST(count(*) FILTER (WHERE "Changed_Credit_Limit" IS NOT NULL AND NOT regexp_matches(replace("Changed_Credit_Limit", '_', ''), '^\s*[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?\s*$')) AS BIGINT) AS unparseable_after_cleaning
FROM features_financials
UNION ALL
SELECT 'features_financials' AS "table", 'Num_Credit_Inquiries' AS "column", CAST(count("Num_Credit_Inquiries") AS BIGINT) AS non_null,
       CAST(count(*) FILTER (WHERE "Num_Credit_Inquiries" IS NOT NULL AND NOT regexp_matches("Num_Credit_Inquiries", '^\s*[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?\s*$')) AS BIGINT) AS unparseable,
       CAST(count(*) FILTER (WHERE "Num_Credit_Inquiries" IS NOT NULL AND NOT regexp_matches(replace("Num_Credit_Inquiries", '_', ''), '^\s*[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?\s*$')) AS BIGINT) AS unparseable_after_cleaning
FROM features_financials
UNION ALL
SELECT 'features_financials' AS "table", 'Outstanding_Debt' AS "column", CAST(count("Outstanding_Debt") AS BIGINT) AS non_null,
       CAST(count(*) FILTER (WHERE "Outstanding_Debt" IS NOT NULL AND NOT regexp_matches("Outstanding_Debt", '^\s*[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?\s*$')) AS BIGINT) AS unparseable,
       CAST(count(*) FILTER (WHERE "Outstanding_Debt" IS NOT NULL AND NOT regexp_matches(replace("Outstanding_Debt", '_', ''), '^\s*[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?\s*$')) AS BIGINT) AS unparseable_after_cleaning
FROM features_financials
UNION ALL
SELECT 'features_financials' AS "table", 'Credit_Utilization_Ratio' AS "column", CAST(count("Credit_Utilization_Ratio") AS BIGINT) AS non_null,
       CAST(count(*) FILTER (WHERE "Credit_Utilization_Ratio" IS NOT NULL AND NOT regexp_matches("Credit_Utilization_Ratio", '^\s*[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?\s*$')) AS BIGINT) AS unparseable,
       CAST(count(*) FILTER (WHERE "Credit_Utilization_Ratio" IS NOT NULL AND NOT regexp_matches(replace("Credit_Utilization_Ratio", '_', ''), '^\s*[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?\s*$')) AS BIGINT) AS unparseable_after_cleaning
FROM features_financials
UNION ALL
SELECT 'features_financials' AS "table", 'Total_EMI_per_month' AS "column", CAST(count("Total_EMI_per_month") AS BIGINT) AS non_null,
       CAST(count(*) FILTER (WHERE "Total_EMI_per_month" IS NOT NULL AND NOT regexp_matches("Total_EMI_per_month", '^\s*[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?\s*$')) AS BIGINT) AS unparseable,
       CAST(count(*) FILTER (WHERE "Total_EMI_per_month" IS NOT NULL AND NOT regexp_matches(replace("Total_EMI_per_month", '_', ''), '^\s*[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?\s*$')) AS BIGINT) AS unparseable_after_cleaning
FROM features_financials
UNION ALL
SELECT 'features_financials' AS "table", 'Amount_invested_monthly' AS "column", CAST(count("Amount_invested_monthly") AS BIGINT) AS non_null,
       CAST(count(*) FILTER (WHERE "Amount_invested_monthly" IS NOT NULL AND NOT regexp_matches("Amount_invested_monthly", '^\s*[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?\s*$')) AS BIGINT) AS unparseable,
       CAST(count(*) FILTER (WHERE "Amount_invested_monthly" IS NOT NULL AND NOT regexp_matches(replace("Amount_invested_monthly", '_', ''), '^\s*[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?\s*$')) AS BIGINT) AS unparseable_after_cleaning
FROM features_financials
UNION ALL
SELECT 'features_financials' AS "table", 'Monthly_Balance' AS "column", CAST(count("Monthly_Balance") AS BIGINT) AS non_null,
       CAST(count(*) FILTER (WHERE "Monthly_Balance" IS NOT NULL AND NOT regexp_matches("Monthly_Balance", '^\s*[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?\s*$')) AS BIGINT) AS unparseable,
       CAST(count(*) FILTER (WHERE "Monthly_Balance" IS NOT NULL AND NOT regexp_matches(replace("Monthly_Balance", '_', ''), '^\s*[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?\s*$')) AS BIGINT) AS unparseable_after_cleaning
FROM features_financials
UNION ALL
SELECT 'feature_clickstream' AS "table", 'fe_1' AS "column", CAST(count("fe_1") AS BIGINT) AS non_null,
       CAST(count(*) FILTER (WHERE "fe_1" IS NOT NULL AND NOT regexp_matches("fe_1", '^\s*[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?\s*$')) AS BIGINT) AS unparseable,
       CAST(count(*) FILTER (WHERE "fe_1" IS NOT NULL AND NOT regexp_matches(replace("fe_1", '_', ''), '^\s*[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?\s*$')) AS BIGINT) AS unparseable_after_cleaning
FROM feature_clickstream
UNION ALL
SELECT 'feature_clickstream' AS "table", 'fe_2' AS "column", CAST(count("fe_2") AS BIGINT) AS non_null,
       CAST(count(*) FILTER (WHERE "fe_2" IS NOT NULL AND NOT regexp_matches("fe_2", '^\s*[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?\s*$')) AS BIGINT) AS unparseable,
       CAST(count(*) FILTER (WHERE "fe_2" IS NOT NULL AND NOT regexp_matches(replace("fe_2", '_', ''), '^\s*[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?\s*$')) AS BIGINT) AS unparseable_after_cleaning
FROM feature_clickstream
UNION ALL
SELECT 'feature_clickstream' AS "table", 'fe_3' AS "column", CAST(count("fe_3") AS BIGINT) AS non_null,
       CAST(count(*) FILTER (WHERE "fe_3" IS NOT NULL AND NOT regexp_matches("fe_3", '^\s*[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?\s*$')) AS BIGINT) AS unparseable,
       CAST(count(*) FILTER (WHERE "fe_3" IS NOT NULL AND NOT regexp_matches(replace("fe_3", '_', ''), '^\s*[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?\s*$')) AS BIGINT) AS unparseable_after_cleaning
FROM feature_clickstream
UNION ALL
SELECT 'feature_clickstream' AS "table", 'fe_4' AS "column", CAST(count("fe_4") AS BIGINT) AS non_null,
       CAST(count(*) FILTER (WHERE "fe_4" IS NOT NULL AND NOT regexp_matches("fe_4", '^\s*[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?\s*$')) AS BIGINT) AS unparseable,
       CAST(count(*) FILTER (WHERE "fe_4" IS NOT NULL AND NOT regexp_matches(replace("fe_4", '_', ''), '^\s*[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?\s*$')) AS BIGINT) AS unparseable_after_cleaning
FROM feature_clickstream
UNION ALL
SELECT 'feature_clickstream' AS "table", 'fe_5' AS "column", CAST(count("fe_5") AS BIGINT) AS non_null,
       CAST(count(*) FILTER (WHERE "fe_5" IS NOT NULL AND NOT regexp_matches("fe_5", '^\s*[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?\s*$')) AS BIGINT) AS unparseable,
       CAST(count(*) FILTER (WHERE "fe_5" IS NOT NULL AND NOT regexp_matches(replace("fe_5", '_', ''), '^\s*[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?\s*$')) AS BIGINT) AS unparseable_after_cleaning
FROM feature_clickstream
UNION ALL
SELECT 'feature_clickstream' AS "table", 'fe_6' AS "column", CAST(count("fe_6") AS BIGINT) AS non_null,
       CAST(count(*) FILTER (WHERE "fe_6" IS NOT NULL AND NOT regexp_matches("fe_6", '^\s*[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?\s*$')) AS BIGINT) AS unparseable,
       CAST(count(*) FILTER (WHERE "fe_6" IS NOT NULL AND NOT regexp_matches(replace("fe_6", '_', ''), '^\s*[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?\s*$')) AS BIGINT) AS unparseable_after_cleaning
FROM feature_clickstream
UNION ALL
SELECT 'feature_clickstream' AS "table", 'fe_7' AS "column", CAST(count("fe_7") AS BIGINT) AS non_null,
       CAST(count(*) FILTER (WHERE "fe_7" IS NOT NULL AND NOT regexp_matches("fe_7", '^\s*[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?\s*$')) AS BIGINT) AS unparseable,
       CAST(count(*) FILTER (WHERE "fe_7" IS NOT NULL AND NOT regexp_matches(replace("fe_7", '_', ''), '^\s*[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?\s*$')) AS BIGINT) AS unparseable_after_cleaning
FROM feature_clickstream
UNION ALL
SELECT 'feature_clickstream' AS "table", 'fe_8' AS "column", CAST(count("fe_8") AS BIGINT) AS non_null,
       CAST(count(*) FILTER (WHERE "fe_8" IS NOT NULL AND NOT regexp_matches("fe_8", '^\s*[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?\s*$')) AS BIGINT) AS unparseable,
       CAST(count(*) FILTER (WHERE "fe_8" IS NOT NULL AND NOT regexp_matches(replace("fe_8", '_', ''), '^\s*[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?\s*$')) AS BIGINT) AS unparseable_after_cleaning
FROM feature_clickstream
UNION ALL
SELECT 'feature_clickstream' AS "table", 'fe_9' AS "column", CAST(count("fe_9") AS BIGINT) AS non_null,
       CAST(count(*) FILTER (WHERE "fe_9" IS NOT NULL AND NOT regexp_matches("fe_9", '^\s*[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?\s*$')) AS BIGINT) AS unparseable,
       CAST(count(*) FILTER (WHERE "fe_9" IS NOT NULL AND NOT regexp_matches(replace("fe_9", '_', ''), '^\s*[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?\s*$')) AS BIGINT) AS unparseable_after_cleaning
FROM feature_clickstream
UNION ALL
SELECT 'feature_clickstream' AS "table", 'fe_10' AS "column", CAST(count("fe_10") AS BIGINT) AS non_null,
       CAST(count(*) FILTER (WHERE "fe_10" IS NOT NULL AND NOT regexp_matches("fe_10", '^\s*[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?\s*$')) AS BIGINT) AS unparseable,
       CAST(count(*) FILTER (WHERE "fe_10" IS NOT NULL AND NOT regexp_matches(replace("fe_10", '_', ''), '^\s*[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?\s*$')) AS BIGINT) AS unparseable_after_cleaning
FROM feature_clickstream
UNION ALL
SELECT 'feature_clickstream' AS "table", 'fe_11' AS "column", CAST(count("fe_11") AS BIGINT) AS non_null,
       CAST(count(*) FILTER (WHERE "fe_11" IS NOT NULL AND NOT regexp_matches("fe_11", '^\s*[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?\s*$')) AS BIGINT) AS unparseable,
       CAST(count(*) FILTER (WHERE "fe_11" IS NOT NULL AND NOT regexp_matches(replace("fe_11", '_', ''), '^\s*[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?\s*$')) AS BIGINT) AS unparseable_after_cleaning
FROM feature_clickstream
UNION ALL
SELECT 'feature_clickstream' AS "table", 'fe_12' AS "column", CAST(count("fe_12") AS BIGINT) AS non_null,
       CAST(count(*) FILTER (WHERE "fe_12" IS NOT NULL AND NOT regexp_matches("fe_12", '^\s*[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?\s*$')) AS BIGINT) AS unparseable,
       CAST(count(*) FILTER (WHERE "fe_12" IS NOT NULL AND NOT regexp_matches(replace("fe_12", '_', ''), '^\s*[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?\s*$')) AS BIGINT) AS unparseable_after_cleaning
FROM feature_clickstream
UNION ALL
SELECT 'feature_clickstream' AS "table", 'fe_13' AS "column", CAST(count("fe_13") AS BIGINT) AS non_null,
       CAST(count(*) FILTER (WHERE "fe_13" IS NOT NULL AND NOT regexp_matches("fe_13", '^\s*[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?\s*$')) AS BIGINT) AS unparseable,
       CAST(count(*) FILTER (WHERE "fe_13" IS NOT NULL AND NOT regexp_matches(replace("fe_13", '_', ''), '^\s*[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?\s*$')) AS BIGINT) AS unparseable_after_cleaning
FROM feature_clickstream
UNION ALL
SELECT 'feature_clickstream' AS "table", 'fe_14' AS "column", CAST(count("fe_14") AS BIGINT) AS non_null,
       CAST(count(*) FILTER (WHERE "fe_14" IS NOT NULL AND NOT regexp_matches("fe_14", '^\s*[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?\s*$')) AS BIGINT) AS unparseable,
       CAST(count(*) FILTER (WHERE "fe_14" IS NOT NULL AND NOT regexp_matches(replace("fe_14", '_', ''), '^\s*[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?\s*$')) AS BIGINT) AS unparseable_after_cleaning
FROM feature_clickstream
UNION ALL
SELECT 'feature_clickstream' AS "table", 'fe_15' AS "column", CAST(count("fe_15") AS BIGINT) AS non_null,
       CAST(count(*) FILTER (WHERE "fe_15" IS NOT NULL AND NOT regexp_matches("fe_15", '^\s*[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?\s*$')) AS BIGINT) AS unparseable,
       CAST(count(*) FILTER (WHERE "fe_15" IS NOT NULL AND NOT regexp_matches(replace("fe_15", '_', ''), '^\s*[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?\s*$')) AS BIGINT) AS unparseable_after_cleaning
FROM feature_clickstream
UNION ALL
SELECT 'feature_clickstream' AS "table", 'fe_16' AS "column", CAST(count("fe_16") AS BIGINT) AS non_null,
       CAST(count(*) FILTER (WHERE "fe_16" IS NOT NULL AND NOT regexp_matches("fe_16", '^\s*[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?\s*$')) AS BIGINT) AS unparseable,
       CAST(count(*) FILTER (WHERE "fe_16" IS NOT NULL AND NOT regexp_matches(replace("fe_16", '_', ''), '^\s*[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?\s*$')) AS BIGINT) AS unparseable_after_cleaning
FROM feature_clickstream
UNION ALL
SELECT 'feature_clickstream' AS "table", 'fe_17' AS "column", CAST(count("fe_17") AS BIGINT) AS non_null,
       CAST(count(*) FILTER (WHERE "fe_17" IS NOT NULL AND NOT regexp_matches("fe_17", '^\s*[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?\s*$')) AS BIGINT) AS unparseable,
       CAST(count(*) FILTER (WHERE "fe_17" IS NOT NULL AND NOT regexp_matches(replace("fe_17", '_', ''), '^\s*[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?\s*$')) AS BIGINT) AS unparseable_after_cleaning
FROM feature_clickstream
UNION ALL
SELECT 'feature_clickstream' AS "table", 'fe_18' AS "column", CAST(count("fe_18") AS BIGINT) AS non_null,
       CAST(count(*) FILTER (WHERE "fe_18" IS NOT NULL AND NOT regexp_matches("fe_18", '^\s*[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?\s*$')) AS BIGINT) AS unparseable,
       CAST(count(*) FILTER (WHERE "fe_18" IS NOT NULL AND NOT regexp_matches(replace("fe_18", '_', ''), '^\s*[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?\s*$')) AS BIGINT) AS unparseable_after_cleaning
FROM feature_clickstream
UNION ALL
SELECT 'feature_clickstream' AS "table", 'fe_19' AS "column", CAST(count("fe_19") AS BIGINT) AS non_null,
       CAST(count(*) FILTER (WHERE "fe_19" IS NOT NULL AND NOT regexp_matches("fe_19", '^\s*[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?\s*$')) AS BIGINT) AS unparseable,
       CAST(count(*) FILTER (WHERE "fe_19" IS NOT NULL AND NOT regexp_matches(replace("fe_19", '_', ''), '^\s*[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?\s*$')) AS BIGINT) AS unparseable_after_cleaning
FROM feature_clickstream
UNION ALL
SELECT 'feature_clickstream' AS "table", 'fe_20' AS "column", CAST(count("fe_20") AS BIGINT) AS non_null,
       CAST(count(*) FILTER (WHERE "fe_20" IS NOT NULL AND NOT regexp_matches("fe_20", '^\s*[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?\s*$')) AS BIGINT) AS unparseable,
       CAST(count(*) FILTER (WHERE "fe_20" IS NOT NULL AND NOT regexp_matches(replace("fe_20", '_', ''), '^\s*[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?\s*$')) AS BIGINT) AS unparseable_after_cleaning
FROM feature_clickstream
UNION ALL
SELECT 'lms_loan_daily' AS "table", 'tenure' AS "column", CAST(count("tenure") AS BIGINT) AS non_null,
       CAST(count(*) FILTER (WHERE "tenure" IS NOT NULL AND NOT regexp_matches("tenure", '^\s*[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?\s*$')) AS BIGINT) AS unparseable,
       CAST(count(*) FILTER (WHERE "tenure" IS NOT NULL AND NOT regexp_matches(replace("tenure", '_', ''), '^\s*[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?\s*$')) AS BIGINT) AS unparseable_after_cleaning
FROM lms_loan_daily
UNION ALL
SELECT 'lms_loan_daily' AS "table", 'installment_num' AS "column", CAST(count("installment_num") AS BIGINT) AS non_null,
       CAST(count(*) FILTER (WHERE "installment_num" IS NOT NULL AND NOT regexp_matches("installment_num", '^\s*[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?\s*$')) AS BIGINT) AS unparseable,
       CAST(count(*) FILTER (WHERE "installment_num" IS NOT NULL AND NOT regexp_matches(replace("installment_num", '_', ''), '^\s*[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?\s*$')) AS BIGINT) AS unparseable_after_cleaning
FROM lms_loan_daily
UNION ALL
SELECT 'lms_loan_daily' AS "table", 'loan_amt' AS "column", CAST(count("loan_amt") AS BIGINT) AS non_null,
       CAST(count(*) FILTER (WHERE "loan_amt" IS NOT NULL AND NOT regexp_matches("loan_amt", '^\s*[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?\s*$')) AS BIGINT) AS unparseable,
       CAST(count(*) FILTER (WHERE "loan_amt" IS NOT NULL AND NOT regexp_matches(replace("loan_amt", '_', ''), '^\s*[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?\s*$')) AS BIGINT) AS unparseable_after_cleaning
FROM lms_loan_daily
UNION ALL
SELECT 'lms_loan_daily' AS "table", 'due_amt' AS "column", CAST(count("due_amt") AS BIGINT) AS non_null,
       CAST(count(*) FILTER (WHERE "due_amt" IS NOT NULL AND NOT regexp_matches("due_amt", '^\s*[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?\s*$')) AS BIGINT) AS unparseable,
       CAST(count(*) FILTER (WHERE "due_amt" IS NOT NULL AND NOT regexp_matches(replace("due_amt", '_', ''), '^\s*[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?\s*$')) AS BIGINT) AS unparseable_after_cleaning
FROM lms_loan_daily
UNION ALL
SELECT 'lms_loan_daily' AS "table", 'paid_amt' AS "column", CAST(count("paid_amt") AS BIGINT) AS non_null,
       CAST(count(*) FILTER (WHERE "paid_amt" IS NOT NULL AND NOT regexp_matches("paid_amt", '^\s*[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?\s*$')) AS BIGINT) AS unparseable,
       CAST(count(*) FILTER (WHERE "paid_amt" IS NOT NULL AND NOT regexp_matches(replace("paid_amt", '_', ''), '^\s*[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?\s*$')) AS BIGINT) AS unparseable_after_cleaning
FROM lms_loan_daily
UNION ALL
SELECT 'lms_loan_daily' AS "table", 'overdue_amt' AS "column", CAST(count("overdue_amt") AS BIGINT) AS non_null,
       CAST(count(*) FILTER (WHERE "overdue_amt" IS NOT NULL AND NOT regexp_matches("overdue_amt", '^\s*[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?\s*$')) AS BIGINT) AS unparseable,
       CAST(count(*) FILTER (WHERE "overdue_amt" IS NOT NULL AND NOT regexp_matches(replace("overdue_amt", '_', ''), '^\s*[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?\s*$')) AS BIGINT) AS unparseable_after_cleaning
FROM lms_loan_daily
UNION ALL
SELECT 'lms_loan_daily' AS "table", 'balance' AS "column", CAST(count("balance") AS BIGINT) AS non_null,
       CAST(count(*) FILTER (WHERE "balance" IS NOT NULL AND NOT regexp_matches("balance", '^\s*[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?\s*$')) AS BIGINT) AS unparseable,
       CAST(count(*) FILTER (WHERE "balance" IS NOT NULL AND NOT regexp_matches(replace("balance", '_', ''), '^\s*[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?\s*$')) AS BIGINT) AS unparseable_after_cleaning
FROM lms_loan_daily
UNION ALL
SELECT 'lms_loan_daily' AS "table", 'mob' AS "column", CAST(count("mob") AS BIGINT) AS non_null,
       CAST(count(*) FILTER (WHERE "mob" IS NOT NULL AND NOT regexp_matches("mob", '^\s*[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?\s*$')) AS BIGINT) AS unparseable,
       CAST(count(*) FILTER (WHERE "mob" IS NOT NULL AND NOT regexp_matches(replace("mob", '_', ''), '^\s*[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?\s*$')) AS BIGINT) AS unparseable_after_cleaning
FROM lms_loan_daily
UNION ALL
SELECT 'lms_loan_daily' AS "table", 'dpd' AS "column", CAST(count("dpd") AS BIGINT) AS non_null,
       CAST(count(*) FILTER (WHERE "dpd" IS NOT NULL AND NOT regexp_matches("dpd", '^\s*[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?\s*$')) AS BIGINT) AS unparseable,
       CAST(count(*) FILTER (WHERE "dpd" IS NOT NULL AND NOT regexp_matches(replace("dpd", '_', ''), '^\s*[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?\s*$')) AS BIGINT) AS unparseable_after_cleaning
FROM lms_loan_daily
