SELECT row_id, (41 - count(cell_value))::INT AS n_missing FROM {{geometry_cells}} GROUP BY row_id
