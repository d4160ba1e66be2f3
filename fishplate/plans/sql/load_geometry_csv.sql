WITH named AS (
    SELECT line_id, replace(lower(name), ' ', '_') AS column_name, first(cell ORDER BY place) AS cell
    FROM {{loaded_geometry_cells}} GROUP BY ALL
), records AS (
    SELECT line_id, json_group_object(column_name, cell) AS record
    FROM (SELECT line_id, unnest((SELECT list(column_name)[2:] FROM (DESCRIBE track_geometry_defects))) AS column_name
          FROM (SELECT DISTINCT line_id FROM named))
    LEFT JOIN named USING (line_id, column_name)
    GROUP BY line_id
)
SELECT line_id,
       unnest(cast_to_type(record, (SELECT first(g) FROM (SELECT * EXCLUDE (row_id) FROM track_geometry_defects) AS g)))
FROM records
