SELECT row_number() OVER (ORDER BY row_id)::INT AS preview_no, row_id, defect_type,
       coalesce(array_to_string(shortlist, ', '), '') AS shortlist, defect_type IN shortlist AS hit
FROM {{baseline}} ORDER BY row_id LIMIT 20
