(SELECT *, 6000000 + rho * sin(theta) AS x, 4500000 + (rho_origin - rho * cos(theta)) AS y
 FROM (SELECT *,
              ln(cos(radians(25)) / cos(radians(55))) / ln(tan(radians(72.5)) / tan(radians(57.5))) AS cone,
              6370997 * cos(radians(25)) * tan(radians(57.5)) ^ cone / cone AS apex,
              apex / tan(radians(45 + latitude / 2)) ^ cone AS rho,
              apex / tan(radians(65)) ^ cone AS rho_origin,
              cone * radians(if(80 - longitude >= 180, -280 - longitude, 80 - longitude)) AS theta
       FROM points
       WHERE abs(latitude) < 90 AND abs(longitude) <= 180))
