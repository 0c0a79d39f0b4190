-- Bronze attributes: raw rows whose snapshot text is midnight on the first of a window month.
WITH bronze AS (
    SELECT Customer_ID, Name, Age, SSN, Occupation, CAST(ts AS DATE) AS snapshot_date, received_at
    FROM (SELECT *, TRY_CAST(snapshot_date AS TIMESTAMP) AS ts FROM features_attributes) AS r
    WHERE ts = CAST(CAST(ts AS DATE) AS TIMESTAMP)
      AND day(ts) = 1
      AND CAST(ts AS DATE) BETWEEN DATE '2023-01-01' AND DATE '2024-12-01'
)
SELECT * FROM bronze
