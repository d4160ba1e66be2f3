WITH records AS (
    SELECT first(cell ORDER BY place) FILTER (name = 'EXCEPTION TYPE') AS exception_type,
           first(cell ORDER BY place) FILTER (name = 'DIVISION') AS division,
           first(cell ORDER BY place) FILTER (name = 'SUBDIVISION') AS subdivision,
           count(cell) = count(*) AS is_complete
    FROM {{loaded_geometry_cells}} GROUP BY line_id
)
SELECT exception_type, count(*) AS n_all, count(*) FILTER (is_complete) AS n_complete,
       count(*) FILTER (division = 'APPALACHIAN' AND subdivision = 'BIG SANDY') AS n_subdivision
FROM records GROUP BY exception_type
