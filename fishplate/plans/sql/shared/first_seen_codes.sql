(SELECT row_id, column_name, (dense_rank() OVER (PARTITION BY column_name ORDER BY first_row) - 1)::INT AS code
 FROM (SELECT *, min(row_id) OVER (PARTITION BY column_name, cell_value) AS first_row
       FROM {{rail_cells}}
       WHERE column_name IN ('side', 'joint_weld', 'track_type', 'curve_tang') AND cell_value IS NOT NULL))
