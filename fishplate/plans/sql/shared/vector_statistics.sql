count(*) AS n_rows, avg(number) AS mean, coalesce(var_samp(number), 0) AS variance,
count(*) FILTER (number <> 0) AS n_nonzero, min(number) AS min_value, max(number) AS max_value,
sum(abs(number)) AS norm_l1, sqrt(sum(number * number)) AS norm_l2
