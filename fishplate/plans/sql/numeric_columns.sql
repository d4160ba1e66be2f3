SELECT column_name, count(cell_value) AS n_present, count(number) AS n_numbers,
       n_present > 0 AND n_present = n_numbers AS is_numeric
FROM (DESCRIBE track_geometry_defects) LEFT JOIN {{geometry_cells}} USING (column_name)
WHERE column_name <> 'row_id'
GROUP BY column_name
