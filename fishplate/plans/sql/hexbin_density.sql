WITH points AS (
    SELECT 'age_size' AS plot, 25 AS nx, 14 AS ny, age AS x, size AS y FROM {{rail}} WHERE size < 700 AND age < 100
    UNION ALL
    SELECT 'mgt_size', 30, 17, mgt, size FROM {{rail}} WHERE size < 700 AND mgt IS NOT NULL
), spanned AS (
    SELECT *, min(x) OVER chart AS x0, max(x) OVER chart - min(x) OVER chart AS width,
           min(y) OVER chart AS y0, max(y) OVER chart - min(y) OVER chart AS height
    FROM points WINDOW chart AS (PARTITION BY plot)
), placed AS (
    SELECT *, if(width = 0, 0, nx * (x - x0) / width) AS u, if(height = 0, 0, ny * (y - y0) / height) AS v,
           (u - round_even(u, 0)) ^ 2 + 3 * (v - round_even(v, 0)) ^ 2
               < (u - (floor(u) + 0.5)) ^ 2 + 3 * (v - (floor(v) + 0.5)) ^ 2 AS is_whole,
           if(is_whole, 2 * round_even(u, 0), 2 * floor(u) + 1)::INT AS u2,
           if(is_whole, 2 * round_even(v, 0), 2 * floor(v) + 1)::INT AS v2
    FROM spanned
)
SELECT plot, u2, v2, x0 + u2 / 2 * width / nx AS centre_x, y0 + v2 / 2 * height / ny AS centre_y, count(*) AS n_rows
FROM placed GROUP BY ALL
