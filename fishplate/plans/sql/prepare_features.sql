WITH codes AS (FROM {{first_seen_codes}})
SELECT row_id, defect_type, [size, weight, mgt, age, track.code, curve.code] AS features
FROM {{rail}}
JOIN (FROM codes WHERE column_name = 'track_type') AS track USING (row_id)
JOIN (FROM codes WHERE column_name = 'curve_tang') AS curve USING (row_id)
WHERE size < 1000 AND age < 100 AND weight IS NOT NULL AND mgt IS NOT NULL AND defect_type IS NOT NULL
