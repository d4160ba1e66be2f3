WITH counts AS (
    SELECT rolled_year, track_type, count(*) AS n
    FROM {{rail}} WHERE rolled_year IS NOT NULL AND track_type IS NOT NULL GROUP BY ALL
)
SELECT rolled_year, track_type, coalesce(n, 0) AS n_rows
FROM (SELECT DISTINCT rolled_year, unnest((SELECT list(DISTINCT track_type) FROM counts)) AS track_type
      FROM counts WHERE rolled_year > 1940)
LEFT JOIN counts USING (rolled_year, track_type)
