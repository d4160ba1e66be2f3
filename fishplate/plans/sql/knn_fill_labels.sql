WITH used AS (
    SELECT row_id, defect_type, [size, weight, mgt, age] AS point
    FROM {{rail}} WHERE size < 1000 AND age < 100 AND weight IS NOT NULL AND mgt IS NOT NULL
), neighbours AS (
    SELECT sought.row_id,
           min_by({id: known.row_id, label: known.defect_type},
                  (round(list_distance(sought.point, known.point) ^ 2, 6), known.row_id), 5) AS nearest
    FROM used AS sought JOIN used AS known ON sought.defect_type IS NULL AND known.defect_type IS NOT NULL
    GROUP BY sought.row_id
), votes AS (
    SELECT row_id, [n.id FOR n IN nearest] AS neighbour_ids, unnest(nearest).label AS predicted_type FROM neighbours
)
FROM (SELECT *, count(*)::INT AS n_votes FROM votes GROUP BY ALL)
QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY n_votes DESC, predicted_type) = 1
