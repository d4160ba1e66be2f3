SELECT *, (row_number() OVER (PARTITION BY column_name ORDER BY cell_value) - 1)::INT AS code,
       count(*) OVER (PARTITION BY column_name)::INT AS arity
FROM (SELECT DISTINCT column_name, cell_value
      FROM {{usable_geometry}} UNPIVOT (cell_value FOR column_name IN (COLUMNS(* EXCLUDE (row_id)))))
