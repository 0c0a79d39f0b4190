-- Null cells of the flagged attribute table.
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
SELECT 'features_attributes' AS "table", CAST(sum(CASE WHEN Customer_ID IS NULL THEN 1 ELSE 0 END + CASE WHEN Name IS NULL THEN 1 ELSE 0 END + CASE WHEN age_value IS NULL THEN 1 ELSE 0 END + CASE WHEN SSN IS NULL THEN 1 ELSE 0 END + CASE WHEN Occupation IS NULL THEN 1 ELSE 0 END + CASE WHEN snapshot_date IS NULL THEN 1 ELSE 0 END + CASE WHEN received_at IS NULL THEN 1 ELSE 0 END + CASE WHEN is_age_valid IS NULL THEN 1 ELSE 0 END + CASE WHEN is_ssn_valid IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS null_cells FROM flagged
