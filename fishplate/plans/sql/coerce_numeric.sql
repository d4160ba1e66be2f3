SELECT row_id,
       [if(regexp_full_match(cell, {{decimal}}) AND isfinite(try_cast(cell AS DOUBLE)), cell::DOUBLE, NULL)
        FOR cell IN cells] AS numbers,
       [if(numbers[i] IS NULL, cell, NULL) FOR cell, i IN cells] AS texts
FROM (SELECT row_id, [*COLUMNS(* EXCLUDE (row_id))] AS cells FROM {{geometry}})
