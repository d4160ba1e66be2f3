WITH binned_values AS (
    SELECT 'rolled_year' AS column_name, 10 AS bins, rolled_year AS x
    FROM {{rail}} WHERE rolled_year IS NOT NULL ORDER BY rolled_year LIMIT 100
)
SELECT * EXCLUDE (column_name) FROM {{histogram}}
