SELECT column_name, cell_value, count(*) AS n_rows FROM {{rail_cells}} WHERE column_name IN {{rail_texts}} GROUP BY ALL
