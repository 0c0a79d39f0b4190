-- Bronze attribute rows dropped for age, without personal data.
WITH bronze_attributes AS (
    SELECT Customer_ID, Name, Age, SSN, Occupation, CAST(ts AS DATE) AS snapshot_date, received_at
    FROM (SELECT *, TRY_CAST(snapshot_date AS TIMESTAMP) AS ts FROM features_attributes) AS r
    WHERE ts = CAST(CAST(ts AS DATE) AS TIMESTAMP)
      AND day(ts) = 1
      AND CAST(ts AS DATE) BETWEEN DATE '2023-01-01' AND DATE '2024-12-01'
),
q AS (
    SELECT Customer_ID, Age, Occupation, snapshot_date, received_at,
           TRY_CAST(regexp_extract(trim(replace(Age, '_', ''), ' '), '^([+-]?[0-9]+)([.][0-9]*)?$', 1) AS INTEGER) AS a
    FROM bronze_attributes
)
SELECT Customer_ID, Age, Occupation, snapshot_date, received_at,
       CASE WHEN a IS NULL THEN 'age_unparseable' ELSE 'age_out_of_range' END AS reason
FROM q WHERE a IS NULL OR a NOT BETWEEN 18 AND 99
