WITH regions AS (
    SELECT 'rail' AS dataset, division, sub_division FROM {{rail}}
    UNION ALL
    SELECT 'geometry', division, subdivision FROM {{geometry}}
)
SELECT dataset, 'subdivision' AS region_level, division, sub_division, count(*) AS n_rows FROM regions GROUP BY ALL
UNION ALL
SELECT dataset, 'division', division, NULL, count(*) FROM regions GROUP BY ALL
