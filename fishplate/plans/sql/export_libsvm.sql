WITH lines AS (
    SELECT line_id, [regexp_replace(cell, {{padding}}, '', 'g') FOR cell IN string_split(line_text, ',')] AS cells
    FROM numeric_csv_lines WHERE line_no > 1
), parts AS (
    SELECT line_id, cells[3] AS label,
           [i || ':' || cell FOR cell, i IN cells[:2] || cells[4:] IF try_cast(cell AS DOUBLE) <> 0] AS pairs,
           false NOT IN [regexp_full_match(cell, {{decimal}}) AND isfinite(try_cast(cell AS DOUBLE))
                         FOR cell IN cells IF cell <> ''] AS is_numeric
    FROM lines
)
SELECT line_id,
       CASE WHEN is_numeric AND label <> ''
            THEN array_to_string([if(try_cast(label AS DOUBLE) = 0, '0', label)] || pairs, ' ') END AS libsvm_line
FROM parts
