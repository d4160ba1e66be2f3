(WITH used AS (
     SELECT row_id, division, defect_type, [floor(size / 10), floor(age / 10)] AS cell
     FROM {{rail}} WHERE defect_type IS NOT NULL AND size IS NOT NULL AND age IS NOT NULL
 ), counts AS (
     SELECT cell, defect_type, count(*) AS n, sum(count(*)) OVER (PARTITION BY cell) AS total
     FROM used GROUP BY cell, defect_type
 ), cells AS (
     SELECT cell, first(defect_type ORDER BY n DESC, defect_type) AS prediction,
            coalesce(list(defect_type ORDER BY defect_type) FILTER (4 * n >= total), []) AS shortlist
     FROM counts GROUP BY cell
 )
 FROM used JOIN cells USING (cell))
