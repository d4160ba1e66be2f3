SELECT row_id, cluster_id, distance
FROM (SELECT row_id, {{typical_flaws}} AS centres, {{nearest_centre}} FROM {{cluster_points}})
