WITH labelled AS (
    FROM (SELECT division, subdivision AS sub_division, exception_type AS label FROM {{geometry}})
    WHERE COLUMNS(*) IS NOT NULL
)
SELECT division, sub_division AS subdivision_a, peer_sub_division AS subdivision_b,
       distance AS share_distance, count_distance
FROM {{region_distances}} WHERE division = peer_division AND sub_division < peer_sub_division
