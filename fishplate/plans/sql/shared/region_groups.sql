(WITH RECURSIVE links AS (
     FROM {{region_distances}} JOIN thresholds ON round(distance, 9) <= threshold WHERE division = peer_division
 ), reached AS (
     SELECT threshold, division, sub_division, sub_division AS member FROM links
     UNION
     SELECT threshold, division, reached.sub_division, links.peer_sub_division
     FROM reached JOIN links USING (threshold, division) WHERE reached.member = links.sub_division
 )
 SELECT threshold, division, sub_division, min(member) AS region_group FROM reached GROUP BY ALL)
