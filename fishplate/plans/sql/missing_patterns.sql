WITH patterns AS (
    SELECT coalesce(list(column_name ORDER BY list_position(regexp_extract_all('{{rail_columns}}', '\w+'), column_name))
                        FILTER (cell_value IS NULL), []) AS names
    FROM {{rail_cells}} GROUP BY row_id
)
SELECT coalesce(array_to_string(names, ','), '') AS missing_columns, len(names)::INT AS n_missing,
       count(*) AS n_rows, count(*) / sum(count(*)) OVER () AS share
FROM patterns GROUP BY names
