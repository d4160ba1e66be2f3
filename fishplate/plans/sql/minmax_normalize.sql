SELECT row_id,
       (COLUMNS('^(size|weight|mgt|age)$') - min(COLUMNS('^(size|weight|mgt|age)$')) OVER ())
           / nullif(max(COLUMNS('^(size|weight|mgt|age)$')) OVER ()
                    - min(COLUMNS('^(size|weight|mgt|age)$')) OVER (), 0) AS "\1_scaled"
FROM {{rail}}
