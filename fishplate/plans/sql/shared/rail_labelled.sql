(FROM (SELECT division, sub_division, defect_type AS label FROM {{rail}}) WHERE COLUMNS(*) IS NOT NULL)
