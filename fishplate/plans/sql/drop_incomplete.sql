FROM {{geometry}} WHERE COLUMNS(*) IS NOT NULL
