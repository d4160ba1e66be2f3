WITH cells AS (
    SELECT 'rail' AS dataset, column_name, row_id, cell_value
    FROM (DESCRIBE rail_defects) LEFT JOIN {{rail_cells}} USING (column_name)
    UNION ALL
    SELECT 'geometry', column_name, row_id, cell_value
    FROM (DESCRIBE track_geometry_defects) LEFT JOIN {{geometry_cells}} USING (column_name)
)
SELECT dataset, column_name,
       count(DISTINCT cell_value) + least(count(row_id) - count(cell_value), 1) AS n_distinct,
       count(row_id) - count(cell_value) AS n_missing,
       (200 * n_missing + count(row_id)) // nullif(2 * count(row_id), 0) / 100 AS missing_ratio
FROM cells WHERE column_name <> 'row_id'
GROUP BY dataset, column_name
