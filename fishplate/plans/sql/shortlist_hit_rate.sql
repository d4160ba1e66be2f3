SELECT defect_type, count(*) AS n_rows, count(*) FILTER (hit) AS n_hits, count(*) FILTER (shortlist = []) AS n_empty,
       n_hits / nullif(n_rows, 0) AS hit_rate
FROM (SELECT *, defect_type IN shortlist AS hit FROM {{baseline}}) GROUP BY ROLLUP (defect_type)
