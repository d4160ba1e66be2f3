SELECT defect_type, count(*) AS n_all,
       count(*) FILTER (row_id IN (SELECT row_id FROM {{rail}} WHERE COLUMNS(*) IS NOT NULL)) AS n_complete,
       count(*) FILTER (division = 'AP' AND sub_division = 'BIG SANDY') AS n_subdivision
FROM {{rail}} GROUP BY defect_type
