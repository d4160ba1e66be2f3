(WITH lines AS (
     SELECT line_id, {{csv_cells}} AS cells FROM rail_csv_lines WHERE line_no > 1
 ), named AS (
     SELECT line_id, unnest(regexp_extract_all('{{rail_columns}}', '\w+')) AS name, unnest(cells[2:]) AS raw
     FROM lines WHERE len(cells) = 22
 ), checked AS (
     SELECT line_id, name, if(raw IN ('NA', 'N/A', '#N/A', 'NULL', 'NaN', 'nan'), NULL, raw) AS cell,
            CASE WHEN name IN {{rail_numbers}}
                 THEN regexp_full_match(cell, {{decimal}}) AND isfinite(try_cast(cell AS DOUBLE))
                 WHEN name = 'date_found'
                 THEN regexp_full_match(cell, '\d{4}-\d\d-\d\d') AND try_cast(cell AS DATE) IS NOT NULL
                 ELSE true END AS fits
     FROM named
 ), records AS (
     SELECT line_id, json_group_object(name, if(fits, cell, NULL)) AS record,
            count(*) FILTER (cell IS NOT NULL AND NOT fits)::INT AS n_bad_cells
     FROM checked GROUP BY line_id
 )
 SELECT line_id, unnest(cast_to_type(record, (SELECT first(r) FROM (SELECT {{rail_columns}} FROM rail_defects) AS r))),
        n_bad_cells
 FROM records)
