(SELECT *,
        CASE WHEN regexp_full_match(cell_value, {{decimal}}) AND isfinite(try_cast(cell_value AS DOUBLE))
             THEN cell_value::DOUBLE END AS number
 FROM {{geometry}} UNPIVOT INCLUDE NULLS (cell_value FOR column_name IN (COLUMNS(* EXCLUDE (row_id)))))
