WITH staged AS (
    SELECT defect_type, {{superclass}} AS superclass,
           unnest(['six', 'four', 'joint_weld', 'three']) AS feature_set,
           unnest([size + weight + mgt + age IS NOT NULL AND track_type || curve_tang IS NOT NULL,
                   size + weight + mgt + age IS NOT NULL,
                   size + mgt IS NOT NULL AND joint_weld IS NOT NULL,
                   size + mgt + age IS NOT NULL]) AS is_complete,
           size < 1000 AND unnest([age < 100, age < 100, true, age < 100]) AS in_bounds
    FROM {{rail}}
)
SELECT feature_set, count(*) AS n_all, count(defect_type) AS n_labelled,
       count(defect_type) FILTER (is_complete) AS n_complete,
       count(defect_type) FILTER (is_complete AND in_bounds) AS n_in_bounds,
       count(superclass) FILTER (is_complete AND in_bounds) AS n_grouped
FROM staged GROUP BY feature_set
