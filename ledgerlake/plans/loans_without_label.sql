-- Loans whose label month has come but that have no label, with the first reason that holds.
WITH bronze_loan_daily AS (
    SELECT loan_id, Customer_ID, loan_start_date, tenure, installment_num, loan_amt, due_amt, paid_amt, overdue_amt, balance, mob, dpd, CAST(ts AS DATE) AS snapshot_date, received_at
    FROM (SELECT *, TRY_CAST(snapshot_date AS TIMESTAMP) AS ts FROM lms_loan_daily) AS r
    WHERE ts = CAST(CAST(ts AS DATE) AS TIMESTAMP)
      AND day(ts) = 1
      AND CAST(ts AS DATE) BETWEEN DATE '2023-01-01' AND DATE '2024-12-01'
),
silver_loan_daily AS (
    SELECT loan_id,
           CASE WHEN starts_with(Customer_ID, 'CUS_') THEN Customer_ID ELSE 'CUS_' || Customer_ID END AS Customer_ID,
           TRY_CAST(loan_start_date AS DATE) AS loan_start_date,
           TRY_CAST(regexp_extract(trim(tenure, ' '), '^([+-]?[0-9]+)([.][0-9]*)?$', 1) AS INTEGER) AS tenure,
           TRY_CAST(regexp_extract(trim(installment_num, ' '), '^([+-]?[0-9]+)([.][0-9]*)?$', 1) AS INTEGER) AS installment_num,
           CASE WHEN regexp_matches(trim(loan_amt, ' '), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$') THEN TRY_CAST(trim(loan_amt, ' ') AS FLOAT) END AS loan_amt,
           CASE WHEN regexp_matches(trim(due_amt, ' '), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$') THEN TRY_CAST(trim(due_amt, ' ') AS FLOAT) END AS due_amt,
           CASE WHEN regexp_matches(trim(paid_amt, ' '), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$') THEN TRY_CAST(trim(paid_amt, ' ') AS FLOAT) END AS paid_amt,
           CASE WHEN regexp_matches(trim(overdue_amt, ' '), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$') THEN TRY_CAST(trim(overdue_amt, ' ') AS FLOAT) END AS overdue_amt,
           CASE WHEN regexp_matches(trim(balance, ' '), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$') THEN TRY_CAST(trim(balance, ' ') AS FLOAT) END AS balance,
           TRY_CAST(regexp_extract(trim(mob, ' '), '^([+-]?[0-9]+)([.][0-9]*)?$', 1) AS INTEGER) AS mob,
           TRY_CAST(regexp_extract(trim(dpd, ' '), '^([+-]?[0-9]+)([.][0-9]*)?$', 1) AS INTEGER) AS dpd,
           snapshot_date, received_at
    FROM bronze_loan_daily
),
started AS (
    SELECT loan_id, min(TRY_CAST(loan_start_date AS DATE)) AS loan_start_date FROM lms_loan_daily GROUP BY loan_id
),
due AS (
    SELECT *, CAST(date_trunc('month', loan_start_date) + INTERVAL 6 MONTH AS DATE) AS label_month FROM started
),
lost AS (
    SELECT loan_id FROM lms_loan_daily
    WHERE TRY_CAST(regexp_extract(trim(mob, ' '), '^([+-]?[0-9]+)([.][0-9]*)?$', 1) AS INTEGER) = 6
      AND (TRY_CAST(snapshot_date AS TIMESTAMP) IS NULL OR day(TRY_CAST(snapshot_date AS TIMESTAMP)) <> 1
           OR TRY_CAST(snapshot_date AS TIMESTAMP) <> date_trunc('day', TRY_CAST(snapshot_date AS TIMESTAMP))
           OR TRY_CAST(snapshot_date AS TIMESTAMP) NOT BETWEEN TIMESTAMP '2023-01-01' AND TIMESTAMP '2024-12-01')
)
SELECT loan_id, loan_start_date, label_month,
       CASE WHEN loan_id IN (SELECT loan_id FROM lost) THEN 'month lost'
            WHEN EXISTS (SELECT 1 FROM silver_loan_daily AS s WHERE s.loan_id = d.loan_id AND s.snapshot_date = d.label_month)
            THEN 'mob lost' ELSE 'no row' END AS reason
FROM due AS d
WHERE label_month BETWEEN DATE '2023-01-01' AND DATE '2024-12-01'
  AND loan_id NOT IN (SELECT loan_id FROM silver_loan_daily WHERE mob = 6)
