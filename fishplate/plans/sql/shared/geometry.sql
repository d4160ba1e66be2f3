(SELECT row_id, nullif(regexp_replace(COLUMNS(* EXCLUDE (row_id)), {{padding}}, '', 'g'), '')
 FROM track_geometry_defects)
