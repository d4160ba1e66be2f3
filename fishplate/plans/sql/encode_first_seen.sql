SELECT row_id, max(code) FILTER (column_name = 'side') AS side_code,
       max(code) FILTER (column_name = 'joint_weld') AS joint_weld_code,
       max(code) FILTER (column_name = 'track_type') AS track_type_code,
       max(code) FILTER (column_name = 'curve_tang') AS curve_tang_code
FROM rail_defects LEFT JOIN {{first_seen_codes}} USING (row_id)
GROUP BY row_id
