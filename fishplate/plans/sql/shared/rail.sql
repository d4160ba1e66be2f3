(SELECT row_id, {{rail_columns}}
 FROM (SELECT row_id, date_found,
              nullif(regexp_replace(COLUMNS({{rail_texts}}), {{padding}}, '', 'g'), ''),
              CASE WHEN isfinite(COLUMNS({{rail_numbers}})) THEN COLUMNS({{rail_numbers}}) + 0.0 END
       FROM rail_defects))
