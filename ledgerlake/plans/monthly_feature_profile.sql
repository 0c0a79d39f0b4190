-- Per month and clickstream feature: count, mean, deviation and extremes.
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
),
long AS (
SELECT snapshot_date, 'fe_1' AS feature, fe_1 AS value FROM silver_clickstream
UNION ALL
SELECT snapshot_date, 'fe_2' AS feature, fe_2 AS value FROM silver_clickstream
UNION ALL
SELECT snapshot_date, 'fe_3' AS feature, fe_3 AS value FROM silver_clickstream
UNION ALL
SELECT snapshot_date, 'fe_4' AS feature, fe_4 AS value FROM silver_clickstream
UNION ALL
SELECT snapshot_date, 'fe_5' AS feature, fe_5 AS value FROM silver_clickstream
UNION ALL
SELECT snapshot_date, 'fe_6' AS feature, fe_6 AS value FROM silver_clickstream
UNION ALL
SELECT snapshot_date, 'fe_7' AS feature, fe_7 AS value FROM silver_clickstream
UNION ALL
SELECT snapshot_date, 'fe_8' AS feature, fe_8 AS value FROM silver_clickstream
UNION ALL
SELECT snapshot_date, 'fe_9' AS feature, fe_9 AS value FROM silver_clickstream
UNION ALL
SELECT snapshot_date, 'fe_10' AS feature, fe_10 AS value FROM silver_clickstream
UNION ALL
SELECT snapshot_date, 'fe_11' AS feature, fe_11 AS value FROM silver_clickstream
UNION ALL
SELECT snapshot_date, 'fe_12' AS feature, fe_12 AS value FROM silver_clickstream
UNION ALL
SELECT snapshot_date, 'fe_13' AS feature, fe_13 AS value FROM silver_clickstream
UNION ALL
SELECT snapshot_date, 'fe_14' AS feature, fe_14 AS value FROM silver_clickstream
UNION ALL
SELECT snapshot_date, 'fe_15' AS feature, fe_15 AS value FROM silver_clickstream
UNION ALL
SELECT snapshot_date, 'fe_16' AS feature, fe_16 AS value FROM silver_clickstream
UNION ALL
SELECT snapshot_date, 'fe_17' AS feature, fe_17 AS value FROM silver_clickstream
UNION ALL
SELECT snapshot_date, 'fe_18' AS feature, fe_18 AS value FROM silver_clickstream
UNION ALL
SELECT snapshot_date, 'fe_19' AS feature, fe_19 AS value FROM silver_clickstream
UNION ALL
SELECT snapshot_date, 'fe_20' AS feature, fe_20 AS value FROM silver_clickstream
)
SELECT snapshot_date, feature, CAST(count(value) AS BIGINT) AS count, avg(value) AS mean, stddev_samp(value) AS std,
       min(value) AS min, max(value) AS max
FROM long GROUP BY snapshot_date, feature
