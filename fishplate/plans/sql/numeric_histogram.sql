WITH binned_values AS (
    SELECT 'rolled_year' AS column_name, 500 AS bins, rolled_year AS x FROM {{rail}} WHERE rolled_year IS NOT NULL
    UNION ALL
    SELECT 'age', 100, age FROM {{rail}} WHERE age IS NOT NULL
)
FROM {{histogram}}
