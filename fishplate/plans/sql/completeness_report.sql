WITH cells AS (
    SELECT 'rail' AS dataset, row_id, cell_value, column_name = 'joint_weld' AS is_excused FROM {{rail_cells}}
    UNION ALL
    SELECT 'geometry', row_id, cell_value,
           column_name IN ('file_name', 'action_date', 'authorized_inspector', 'approved_date', 'approved_by')
    FROM {{geometry_cells}}
), records AS (
    SELECT dataset, row_id, bool_and(cell_value IS NOT NULL) AS has_all,
           bool_and(cell_value IS NOT NULL OR is_excused) AS has_usable
    FROM cells GROUP BY dataset, row_id
)
SELECT dataset, column_set, count(row_id) AS n_rows,
       count(row_id) FILTER (if(column_set = 'all', has_all, has_usable)) AS n_complete,
       n_complete / nullif(n_rows, 0) AS kept_ratio
FROM (VALUES ('rail', 'all'), ('rail', 'usable'), ('geometry', 'all'), ('geometry', 'usable'))
    AS demands(dataset, column_set)
LEFT JOIN records USING (dataset)
GROUP BY dataset, column_set
