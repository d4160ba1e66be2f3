WITH numbers AS (
    FROM (SELECT rolled_year, age FROM {{rail}}) UNPIVOT INCLUDE NULLS (x FOR section IN (rolled_year, age))
), types AS (
    SELECT defect_type, count(*) AS n FROM {{rail}} WHERE defect_type IS NOT NULL GROUP BY ALL
)
SELECT section, unnest(['mean', 'variance', 'std', 'max', 'min', 'missing']) AS item,
       unnest([avg(x), var_samp(x), stddev_samp(x), max(x), min(x), count(*) - count(x)]) AS figure
FROM numbers GROUP BY section
UNION ALL
SELECT 'track_type', track_type, count(*) FROM {{rail}} WHERE track_type IS NOT NULL GROUP BY ALL
UNION ALL
(SELECT 'most_common', * FROM types ORDER BY n DESC, defect_type LIMIT 8)
UNION ALL
(SELECT 'least_common', * FROM types ORDER BY n, defect_type LIMIT 5)
