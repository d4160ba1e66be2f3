SELECT 'age_size' AS plot, age AS x, size AS y, count(*) AS n_rows
FROM {{rail}} WHERE age >= 1 AND age < 100 AND size BETWEEN 1 AND 50 GROUP BY ALL
UNION ALL
SELECT 'mgt_size', mgt, size, count(*) FROM {{rail}} WHERE mgt IS NOT NULL AND size BETWEEN 0 AND 20 GROUP BY ALL
