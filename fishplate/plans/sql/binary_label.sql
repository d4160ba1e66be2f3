SELECT row_id, defect_type, (defect_type = 'TDD')::INT AS is_target FROM {{rail}} WHERE defect_type IS NOT NULL
