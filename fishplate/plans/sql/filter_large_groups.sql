SELECT *, count(*) OVER (PARTITION BY division, sub_division) AS group_rows
FROM (SELECT row_id, division, sub_division, defect_type, size, weight, mgt, age
      FROM {{rail}} WHERE size < 1000 AND age < 100)
WHERE COLUMNS(*) IS NOT NULL
QUALIFY group_rows >= 700
