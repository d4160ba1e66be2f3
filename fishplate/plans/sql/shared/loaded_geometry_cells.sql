(WITH lines AS (
     SELECT line_id, file_id, line_no, {{csv_cells}} AS cells FROM geometry_csv_lines
 )
 SELECT record.line_id, generate_subscripts(header.cells[2:], 1) AS place,
        unnest(header.cells[2:]) AS name, unnest(record.cells[2:]) AS cell
 FROM lines AS record JOIN lines AS header USING (file_id)
 WHERE header.line_no = 1 AND record.line_no > 1 AND len(record.cells) = len(header.cells))
