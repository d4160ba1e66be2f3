WITH labelled AS (FROM {{rail_labelled}}), thresholds AS (SELECT unnest([0.05, 0.1, 0.2, 0.3, 0.5])::DOUBLE AS threshold)
SELECT division, threshold, count(*)::INT AS n_groups, count(*) FILTER (members = 1)::INT AS n_alone,
       max(members)::INT AS largest_group
FROM (SELECT division, threshold, region_group, count(*) AS members FROM {{region_groups}} GROUP BY ALL)
GROUP BY division, threshold
