SELECT column_name, count(x) AS n_present, count(row_id) - count(x) AS n_missing, avg(x) AS mean,
       var_samp(x) AS variance, stddev_samp(x) AS std, min(x) AS min_value, max(x) AS max_value
FROM (SELECT unnest({{rail_numbers}}) AS column_name)
LEFT JOIN (SELECT *, try_cast(cell_value AS DOUBLE) AS x FROM {{rail_cells}}) USING (column_name)
GROUP BY column_name
