(FROM (SELECT row_id, exception_type, curve, event, frieght_mph_q, track FROM {{geometry}})
 WHERE COLUMNS(*) IS NOT NULL)
