-- Earliest and latest parsed snapshot date per raw source.
SELECT 'features_attributes' AS "table", min(TRY_CAST(snapshot_date AS DATE)) AS min_date, max(TRY_CAST(snapshot_date AS DATE)) AS max_date FROM features_attributes
UNION ALL
SELECT 'features_financials' AS "table", min(TRY_CAST(snapshot_date AS DATE)) AS min_date, max(TRY_CAST(snapshot_date AS DATE)) AS max_date FROM features_financials
UNION ALL
SELECT 'feature_clickstream' AS "table", min(TRY_CAST(snapshot_date AS DATE)) AS min_date, max(TRY_CAST(snapshot_date AS DATE)) AS max_date FROM feature_clickstream
UNION ALL
SELECT 'lms_loan_daily' AS "table", min(TRY_CAST(snapshot_date AS DATE)) AS min_date, max(TRY_CAST(snapshot_date AS DATE)) AS max_date FROM lms_loan_daily
