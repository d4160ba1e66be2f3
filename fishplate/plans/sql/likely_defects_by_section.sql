WITH counts AS (
    SELECT *, count(*) AS n_rows
    FROM (SELECT division, sub_division, prefix, floor(milepost)::BIGINT AS mile, defect_type FROM {{rail}})
    WHERE COLUMNS(*) IS NOT NULL GROUP BY ALL
)
SELECT division, sub_division, prefix, mile,
       row_number() OVER (section ORDER BY n_rows DESC, defect_type)::INT AS type_rank,
       defect_type, n_rows, n_rows / sum(n_rows) OVER section AS share
FROM counts
WINDOW section AS (PARTITION BY division, sub_division, prefix, mile)
QUALIFY type_rank <= 3
