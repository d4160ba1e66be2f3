WITH listed AS (
    SELECT division_id, nullif(regexp_replace(COLUMNS(* EXCLUDE (division_id)), {{padding}}, '', 'g'), '')
    FROM division_codes
), codes AS (
    SELECT division_name, first(division_code ORDER BY division_id) AS code FROM listed GROUP BY division_name
), earlier AS (
    SELECT row_id, code, subdivision, prefix, floor(numbers.location_mp) AS mile, exception_type,
           CASE WHEN regexp_full_match(exception_date, '\d{4}-\d\d-\d\d')
                THEN try_cast(exception_date AS DATE) END AS found
    FROM {{geometry}} JOIN {{geometry_doubles}} AS numbers USING (row_id) JOIN codes ON division = division_name
)
SELECT r.row_id, r.defect_type, count(g.row_id) AS n_earlier,
       last(g.row_id ORDER BY g.found, g.row_id) AS geometry_row_id,
       last(g.exception_type ORDER BY g.found, g.row_id) AS exception_type,
       min(r.date_found - g.found)::INT AS days_between
FROM {{rail}} AS r LEFT JOIN earlier AS g
    ON g.code = r.division AND g.subdivision = r.sub_division AND g.prefix = r.prefix AND g.mile = floor(r.milepost)
    AND g.found < r.date_found
WHERE r.division IS NOT NULL AND r.sub_division IS NOT NULL AND r.prefix IS NOT NULL AND r.milepost IS NOT NULL
    AND r.date_found IS NOT NULL
GROUP BY r.row_id, r.defect_type
