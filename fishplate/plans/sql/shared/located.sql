(SELECT row_id, exception_type, doubles.latitude, doubles.longitude
 FROM {{geometry}} JOIN {{geometry_doubles}} AS doubles USING (row_id)
 WHERE exception_type IS NOT NULL AND doubles.latitude IS NOT NULL AND doubles.longitude IS NOT NULL)
