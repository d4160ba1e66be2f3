(SELECT row_id, size, mgt, age FROM {{rail}} WHERE size < 1000 AND age < 100 AND mgt IS NOT NULL)
