-- First twenty flagged attribute rows under a total order.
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
SELECT * FROM flagged
ORDER BY Customer_ID ASC NULLS FIRST, received_at ASC NULLS FIRST, Name ASC NULLS FIRST, age_value ASC NULLS FIRST,
         SSN ASC NULLS FIRST, Occupation ASC NULLS FIRST, snapshot_date ASC NULLS FIRST, is_age_valid ASC NULLS FIRST,
         is_ssn_valid ASC NULLS FIRST
LIMIT 20
