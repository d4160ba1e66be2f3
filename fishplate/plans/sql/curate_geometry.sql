SELECT texts.* EXCLUDE (file_name, action_date, authorized_inspector, approved_date, approved_by) REPLACE (
    CASE WHEN regexp_full_match(exception_date, '\d{4}-\d\d-\d\d')
         THEN try_cast(exception_date AS DATE) END AS exception_date,
    n.location_mp AS location_mp, n.location_offset AS location_offset, n.length AS length, n.maxval AS maxval,
    n.begin_mp AS begin_mp, n.begin_offset AS begin_offset, n.end_mp AS end_mp, n.end_offset_feet AS end_offset_feet,
    n.event_offset AS event_offset, n.passenger_mph_q AS passenger_mph_q, n.cant_left AS cant_left,
    n.cant_right AS cant_right, n.latitude AS latitude, n.longitude AS longitude)
FROM {{geometry}} AS texts JOIN {{geometry_doubles}} AS n USING (row_id)
