-- Frequency of each validity flag value.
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
),
long AS (
    SELECT 'is_age_valid' AS flag, is_age_valid AS value FROM flagged
    UNION ALL
    SELECT 'is_ssn_valid' AS flag, is_ssn_valid AS value FROM flagged
)
SELECT flag, value, CAST(count(*) AS BIGINT) AS rows FROM long WHERE value IS NOT NULL GROUP BY flag, value
ORDER BY rows DESC, value ASC, flag ASC
