WITH points AS (FROM {{located}}), counts AS (
    SELECT floor(x / 5000)::BIGINT AS cell_x, floor(y / 5000)::BIGINT AS cell_y, exception_type, count(*) AS n
    FROM {{projected_points}} GROUP BY ALL
)
SELECT cell_x, cell_y, sum(n)::BIGINT AS n_rows, count(*)::INT AS n_types,
       first(exception_type ORDER BY n DESC, exception_type) AS top_type
FROM counts GROUP BY cell_x, cell_y
