SELECT row_id, (dense_rank() OVER (ORDER BY exception_type) - 1)::DOUBLE AS label,
       [dense_rank() OVER (ORDER BY curve) - 1, dense_rank() OVER (ORDER BY event) - 1,
        dense_rank() OVER (ORDER BY frieght_mph_q) - 1, dense_rank() OVER (ORDER BY track) - 1]::DOUBLE[] AS features
FROM {{usable_geometry}}
