WITH labelled AS (FROM {{rail_labelled}})
SELECT division, sub_division,
       row_number() OVER (PARTITION BY division, sub_division
                          ORDER BY round(distance, 9), peer_division, peer_sub_division)::INT AS peer_rank,
       peer_division, peer_sub_division, distance
FROM {{region_distances}} WHERE (division, sub_division) <> (peer_division, peer_sub_division)
QUALIFY peer_rank <= 3
