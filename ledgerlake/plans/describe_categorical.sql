-- Count, distinct values, most frequent value and its frequency per text column.
WITH long AS (
SELECT 'features_attributes' AS "table", 'Customer_ID' AS "column", "Customer_ID" AS value FROM features_attributes
UNION ALL
SELECT 'features_attributes' AS "table", 'Name' AS "column", "Name" AS value FROM features_attributes
UNION ALL
SELECT 'features_attributes' AS "table", 'SSN' AS "column", "SSN" AS value FROM features_attributes
UNION ALL
SELECT 'features_attributes' AS "table", 'Occupation' AS "column", "Occupation" AS value FROM features_attributes
UNION ALL
SELECT 'features_attributes' AS "table", 'snapshot_date' AS "column", "snapshot_date" AS value FROM features_attributes
UNION ALL
SELECT 'features_financials' AS "table", 'Customer_ID' AS "column", "Customer_ID" AS value FROM features_financials
UNION ALL
SELECT 'features_financials' AS "table", 'Type_of_Loan' AS "column", "Type_of_Loan" AS value FROM features_financials
UNION ALL
SELECT 'features_financials' AS "table", 'Credit_Mix' AS "column", "Credit_Mix" AS value FROM features_financials
UNION ALL
SELECT 'features_financials' AS "table", 'Credit_History_Age' AS "column", "Credit_History_Age" AS value FROM features_financials
UNION ALL
SELECT 'features_financials' AS "table", 'Payment_of_Min_Amount' AS "column", "Payment_of_Min_Amount" AS value FROM features_financials
UNION ALL
SELECT 'features_financials' AS "table", 'Payment_Behaviour' AS "column", "Payment_Behaviour" AS value FROM features_financials
UNION ALL
SELECT 'features_financials' AS "table", 'snapshot_date' AS "column", "snapshot_date" AS value FROM features_financials
UNION ALL
SELECT 'lms_loan_daily' AS "table", 'loan_id' AS "column", "loan_id" AS value FROM lms_loan_daily
UNION ALL
SELECT 'lms_loan_daily' AS "table", 'Customer_ID' AS "column", "Customer_ID" AS value FROM lms_loan_daily
UNION ALL
SELECT 'lms_loan_daily' AS "table", 'loan_start_date' AS "column", "loan_start_date" AS value FROM lms_loan_daily
UNION ALL
SELECT 'lms_loan_daily' AS "table", 'snapshot_date' AS "column", "snapshot_date" AS value FROM lms_loan_daily
),
freq AS (
    SELECT "table", "column", value, count(*) AS n FROM long WHERE value IS NOT NULL GROUP BY ALL
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY "table", "column" ORDER BY n DESC, value ASC) AS rk FROM freq
),
cols AS (SELECT DISTINCT "table", "column" FROM long)
SELECT c."table", c."column",
       CAST(coalesce((SELECT sum(n) FROM freq f WHERE f."table" = c."table" AND f."column" = c."column"), 0) AS BIGINT) AS count,
       CAST((SELECT count(*) FROM freq f WHERE f."table" = c."table" AND f."column" = c."column") AS BIGINT) AS "unique",
       r.value AS top, CAST(r.n AS BIGINT) AS freq
FROM cols AS c
LEFT JOIN ranked AS r ON r."table" = c."table" AND r."column" = c."column" AND r.rk = 1
