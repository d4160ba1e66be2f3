WITH cells AS (
    FROM (SELECT row_id, age, mgt, size, weight FROM {{rail}} WHERE size < 700 AND age < 100)
    UNPIVOT INCLUDE NULLS (x FOR name IN (age, mgt, size, weight))
)
SELECT a.name AS column_a, b.name AS column_b, count(a.x + b.x) AS n_rows,
       nullif(corr(a.x, b.x), 'NaN') AS correlation
FROM cells AS a JOIN cells AS b ON a.row_id = b.row_id AND a.name < b.name
GROUP BY ALL
