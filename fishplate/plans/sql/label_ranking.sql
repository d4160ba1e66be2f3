WITH counts AS (
    SELECT 'rail' AS dataset, defect_type AS label, count(*) AS n_rows FROM {{rail}} GROUP BY ALL
    UNION ALL
    SELECT 'geometry', exception_type, count(*) FROM {{geometry}} GROUP BY ALL
)
SELECT *, row_number() OVER (PARTITION BY dataset ORDER BY n_rows DESC, label)::INT AS common_rank,
       row_number() OVER (PARTITION BY dataset ORDER BY n_rows, label)::INT AS rare_rank
FROM counts WHERE label IS NOT NULL
