SELECT division, sub_division, date_trunc('month', date_found)::DATE AS month_start, defect_type, count(*) AS n_rows,
       count(*) FILTER (row_id IN (SELECT row_id FROM {{rail}} WHERE COLUMNS(*) IS NOT NULL)) AS n_complete
FROM {{rail}} GROUP BY ALL
