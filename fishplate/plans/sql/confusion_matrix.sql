WITH counts AS (
    SELECT defect_type AS true_type, prediction AS predicted_type, count(*) AS n FROM {{baseline}} GROUP BY ALL
)
SELECT true_type, predicted_type, coalesce(n, 0) AS n_rows, n_rows / total AS row_share
FROM (SELECT true_type, sum(n) AS total, unnest((SELECT list(DISTINCT true_type) FROM counts)) AS predicted_type
      FROM counts GROUP BY true_type)
LEFT JOIN counts USING (true_type, predicted_type)
