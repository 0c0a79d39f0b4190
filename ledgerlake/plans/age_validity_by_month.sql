-- Age and SSN validity per parsed snapshot month.
WITH flags AS (
    SELECT Customer_ID, Name, CASE WHEN regexp_matches(split_part(Age, '_', 1), '^\s*[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?\s*$') THEN TRY_CAST(regexp_replace(split_part(Age, '_', 1), '^\s+|\s+$', '', 'g') AS DOUBLE) END AS age_value, SSN, Occupation,
           TRY_CAST(snapshot_date AS DATE) AS snapshot_date, received_at
    FROM features_attributes
),
flagged AS (
    SELECT Customer_ID, Name, age_value, SSN, Occupation, snapshot_date, received_at,
           coalesce(age_value BETWEEN 18 AND 99, false) AS is_age_valid,
           regexp_matches(SSN, '^[0-9]{3}-[0-9]{2}-[0-9]{4}$') AS is_ssn_valid
    FROM flags
)
SELECT snapshot_date, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE is_age_valid) AS BIGINT) AS age_valid,
       CAST(count(*) FILTER (WHERE is_ssn_valid) AS BIGINT) AS ssn_valid,
       CAST(count(*) FILTER (WHERE NOT is_ssn_valid) AS BIGINT) AS ssn_invalid,
       CAST(count(*) FILTER (WHERE SSN IS NULL) AS BIGINT) AS ssn_missing
FROM flagged GROUP BY snapshot_date
