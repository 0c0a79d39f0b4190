-- Three-month trailing average of every clickstream feature per customer and month.
WITH bronze_clickstream AS (
    SELECT fe_1, fe_2, fe_3, fe_4, fe_5, fe_6, fe_7, fe_8, fe_9, fe_10, fe_11, fe_12, fe_13, fe_14, fe_15, fe_16, fe_17, fe_18, fe_19, fe_20, Customer_ID, CAST(ts AS DATE) AS snapshot_date, received_at
    FROM (SELECT *, TRY_CAST(snapshot_date AS TIMESTAMP) AS ts FROM feature_clickstream) AS r
    WHERE ts = CAST(CAST(ts AS DATE) AS TIMESTAMP)
      AND day(ts) = 1
      AND CAST(ts AS DATE) BETWEEN DATE '2023-01-01' AND DATE '2024-12-01'
),
silver_clickstream AS (
    SELECT TRY_CAST(regexp_extract(trim(fe_1, ' '), '^([+-]?[0-9]+)([.][0-9]*)?$', 1) AS INTEGER) AS fe_1,
           TRY_CAST(regexp_extract(trim(fe_2, ' '), '^([+-]?[0-9]+)([.][0-9]*)?$', 1) AS INTEGER) AS fe_2,
           TRY_CAST(regexp_extract(trim(fe_3, ' '), '^([+-]?[0-9]+)([.][0-9]*)?$', 1) AS INTEGER) AS fe_3,
           TRY_CAST(regexp_extract(trim(fe_4, ' '), '^([+-]?[0-9]+)([.][0-9]*)?$', 1) AS INTEGER) AS fe_4,
           TRY_CAST(regexp_extract(trim(fe_5, ' '), '^([+-]?[0-9]+)([.][0-9]*)?$', 1) AS INTEGER) AS fe_5,
           TRY_CAST(regexp_extract(trim(fe_6, ' '), '^([+-]?[0-9]+)([.][0-9]*)?$', 1) AS INTEGER) AS fe_6,
           TRY_CAST(regexp_extract(trim(fe_7, ' '), '^([+-]?[0-9]+)([.][0-9]*)?$', 1) AS INTEGER) AS fe_7,
           TRY_CAST(regexp_extract(trim(fe_8, ' '), '^([+-]?[0-9]+)([.][0-9]*)?$', 1) AS INTEGER) AS fe_8,
           TRY_CAST(regexp_extract(trim(fe_9, ' '), '^([+-]?[0-9]+)([.][0-9]*)?$', 1) AS INTEGER) AS fe_9,
           TRY_CAST(regexp_extract(trim(fe_10, ' '), '^([+-]?[0-9]+)([.][0-9]*)?$', 1) AS INTEGER) AS fe_10,
           TRY_CAST(regexp_extract(trim(fe_11, ' '), '^([+-]?[0-9]+)([.][0-9]*)?$', 1) AS INTEGER) AS fe_11,
           TRY_CAST(regexp_extract(trim(fe_12, ' '), '^([+-]?[0-9]+)([.][0-9]*)?$', 1) AS INTEGER) AS fe_12,
           TRY_CAST(regexp_extract(trim(fe_13, ' '), '^([+-]?[0-9]+)([.][0-9]*)?$', 1) AS INTEGER) AS fe_13,
           TRY_CAST(regexp_extract(trim(fe_14, ' '), '^([+-]?[0-9]+)([.][0-9]*)?$', 1) AS INTEGER) AS fe_14,
           TRY_CAST(regexp_extract(trim(fe_15, ' '), '^([+-]?[0-9]+)([.][0-9]*)?$', 1) AS INTEGER) AS fe_15,
           TRY_CAST(regexp_extract(trim(fe_16, ' '), '^([+-]?[0-9]+)([.][0-9]*)?$', 1) AS INTEGER) AS fe_16,
           TRY_CAST(regexp_extract(trim(fe_17, ' '), '^([+-]?[0-9]+)([.][0-9]*)?$', 1) AS INTEGER) AS fe_17,
           TRY_CAST(regexp_extract(trim(fe_18, ' '), '^([+-]?[0-9]+)([.][0-9]*)?$', 1) AS INTEGER) AS fe_18,
           TRY_CAST(regexp_extract(trim(fe_19, ' '), '^([+-]?[0-9]+)([.][0-9]*)?$', 1) AS INTEGER) AS fe_19,
           TRY_CAST(regexp_extract(trim(fe_20, ' '), '^([+-]?[0-9]+)([.][0-9]*)?$', 1) AS INTEGER) AS fe_20,
           CASE WHEN starts_with(Customer_ID, 'CUS_') THEN Customer_ID ELSE 'CUS_' || Customer_ID END AS Customer_ID,
           snapshot_date
    FROM bronze_clickstream
)
SELECT k.Customer_ID, k.snapshot_date, CAST(count(DISTINCT s.snapshot_date) AS INTEGER) AS months_seen,
       avg(s.fe_1) AS fe_1_avg3,
       avg(s.fe_2) AS fe_2_avg3,
       avg(s.fe_3) AS fe_3_avg3,
       avg(s.fe_4) AS fe_4_avg3,
       avg(s.fe_5) AS fe_5_avg3,
       avg(s.fe_6) AS fe_6_avg3,
       avg(s.fe_7) AS fe_7_avg3,
       avg(s.fe_8) AS fe_8_avg3,
       avg(s.fe_9) AS fe_9_avg3,
       avg(s.fe_10) AS fe_10_avg3,
       avg(s.fe_11) AS fe_11_avg3,
       avg(s.fe_12) AS fe_12_avg3,
       avg(s.fe_13) AS fe_13_avg3,
       avg(s.fe_14) AS fe_14_avg3,
       avg(s.fe_15) AS fe_15_avg3,
       avg(s.fe_16) AS fe_16_avg3,
       avg(s.fe_17) AS fe_17_avg3,
       avg(s.fe_18) AS fe_18_avg3,
       avg(s.fe_19) AS fe_19_avg3,
       avg(s.fe_20) AS fe_20_avg3
FROM (SELECT DISTINCT Customer_ID, snapshot_date FROM silver_clickstream) AS k
JOIN silver_clickstream AS s
  ON s.Customer_ID = k.Customer_ID AND s.snapshot_date BETWEEN k.snapshot_date - INTERVAL 2 MONTH AND k.snapshot_date
GROUP BY k.Customer_ID, k.snapshot_date
