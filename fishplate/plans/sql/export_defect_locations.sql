WITH lines AS (SELECT line_id, {{csv_cells}} AS cells FROM geometry_csv_lines WHERE line_no > 1)
SELECT line_id, cells[6] AS exception_type,
       try_cast(cells[34] AS DOUBLE) AS latitude, try_cast(cells[35] AS DOUBLE) AS longitude
FROM lines
WHERE len(cells) = 42 AND exception_type IS NOT NULL AND isfinite(latitude) AND isfinite(longitude)
  AND regexp_full_match(cells[34], {{decimal}}) AND regexp_full_match(cells[35], {{decimal}})
