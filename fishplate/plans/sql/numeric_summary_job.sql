SELECT column_name, {{vector_statistics}}
FROM (FROM {{geometry_cells}} QUALIFY count(cell_value) OVER (PARTITION BY row_id) = 41)
GROUP BY column_name
HAVING count(number) = count(*)
