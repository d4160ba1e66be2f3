WITH counts AS (
    SELECT age, defect_type, count(*) AS n FROM {{rail}} WHERE defect_type IS NOT NULL GROUP BY ALL
), commonest AS (
    SELECT defect_type FROM counts GROUP BY defect_type ORDER BY sum(n) DESC, defect_type LIMIT 5
)
SELECT age, defect_type, coalesce(n, 0) AS n_rows
FROM (SELECT DISTINCT age, unnest((SELECT list(defect_type) FROM commonest)) AS defect_type
      FROM counts WHERE age IS NOT NULL)
LEFT JOIN counts USING (age, defect_type)
