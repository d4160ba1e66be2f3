SELECT row_id, defect_type, {{superclass}} AS superclass FROM {{rail}} WHERE superclass IS NOT NULL
