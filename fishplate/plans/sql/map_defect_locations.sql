WITH lines AS (
    SELECT [regexp_replace(field, {{padding}}, '', 'g') FOR field IN string_split(line_text, ',')] AS fields
    FROM location_lines
), points AS (
    SELECT fields[1] AS exception_type,
           try_cast(fields[2] AS DOUBLE) AS latitude, try_cast(fields[3] AS DOUBLE) AS longitude
    FROM lines
    WHERE fields[1] <> '' AND regexp_full_match(fields[2], {{decimal}}) AND regexp_full_match(fields[3], {{decimal}})
)
SELECT exception_type, latitude, longitude, (dense_rank() OVER (ORDER BY exception_type) - 1)::INT AS type_index, x, y
FROM {{projected_points}}
