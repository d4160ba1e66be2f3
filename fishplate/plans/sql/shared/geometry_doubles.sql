(SELECT row_id,
        CASE WHEN regexp_full_match(COLUMNS({{geometry_numbers}}), {{decimal}})
                  AND isfinite(try_cast(COLUMNS({{geometry_numbers}}) AS DOUBLE))
             THEN COLUMNS({{geometry_numbers}})::DOUBLE END
 FROM {{geometry}})
