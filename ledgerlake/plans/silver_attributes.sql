-- Silver attributes: typed rows with an age of 18 to 99.
WITH bronze_attributes AS (
    SELECT Customer_ID, Name, Age, SSN, Occupation, CAST(ts AS DATE) AS snapshot_date, received_at
    FROM (SELECT *, TRY_CAST(snapshot_date AS TIMESTAMP) AS ts FROM features_attributes) AS r
    WHERE ts = CAST(CAST(ts AS DATE) AS TIMESTAMP)
      AND day(ts) = 1
      AND CAST(ts AS DATE) BETWEEN DATE '2023-01-01' AND DATE '2024-12-01'
),
silver_attributes AS (
    SELECT * FROM (
        SELECT CASE WHEN starts_with(Customer_ID, 'CUS_') THEN Customer_ID ELSE 'CUS_' || Customer_ID END AS Customer_ID,
               TRY_CAST(regexp_extract(trim(replace(Age, '_', ''), ' '), '^([+-]?[0-9]+)([.][0-9]*)?$', 1) AS INTEGER) AS Age,
               Occupation, snapshot_date
        FROM bronze_attributes
    ) AS a
    WHERE Age BETWEEN 18 AND 99
)
SELECT * FROM silver_attributes
