SELECT count(*) AS n_rows, coalesce(sum(distance), 0) AS sum_distance, coalesce(sum(distance ^ 2), 0) AS sum_squared
FROM (SELECT {{typical_flaws}} AS centres, {{nearest_centre}} FROM {{cluster_points}})
