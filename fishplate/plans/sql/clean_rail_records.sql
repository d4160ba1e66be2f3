FROM (SELECT * EXCLUDE (joint_weld) FROM {{rail}} WHERE size < 1000 AND age < 100) WHERE COLUMNS(*) IS NOT NULL
