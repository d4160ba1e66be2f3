SELECT grouping(division) = 1 AS is_total, division, count(*) AS n_rows,
       count(*) FILTER (prediction = defect_type) AS n_correct,
       n_correct / nullif(n_rows, 0) AS accuracy, 1 - accuracy AS error_rate
FROM {{baseline}} GROUP BY ROLLUP (division)
