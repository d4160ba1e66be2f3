SELECT exception_type, count(*) AS n_rows, min(latitude) AS min_latitude, max(latitude) AS max_latitude,
       min(longitude) AS min_longitude, max(longitude) AS max_longitude
FROM {{located}} GROUP BY ROLLUP (exception_type)
