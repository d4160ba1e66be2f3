SELECT row_id, size, age, size < 700 AS for_charts FROM {{rail}} WHERE size < 1000 AND age < 100
