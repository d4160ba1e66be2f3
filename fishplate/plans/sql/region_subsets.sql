SELECT row_id, sub_division, defect_type, size, weight, mgt, age,
       sub_division IS NOT DISTINCT FROM 'BIG SANDY' AS in_subdivision
FROM {{rail}} WHERE division = 'AP'
