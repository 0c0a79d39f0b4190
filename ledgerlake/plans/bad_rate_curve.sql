-- Bad rate per months on book for loans started before 2024.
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
           snapshot_date
    FROM bronze_loan_daily
)
SELECT mob, avg(CASE WHEN dpd >= 30 THEN 1 ELSE 0 END) AS bad_rate
FROM silver_loan_daily
WHERE loan_start_date < DATE '2024-01-01' AND mob IS NOT NULL
GROUP BY mob ORDER BY mob
