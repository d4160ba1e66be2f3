(FROM (SELECT row_id, COLUMNS(* EXCLUDE (row_id))::VARCHAR FROM {{rail}})
 UNPIVOT INCLUDE NULLS (cell_value FOR column_name IN (COLUMNS(* EXCLUDE (row_id)))))
