WITH labelled AS (FROM {{rail_labelled}}), thresholds AS (SELECT 0.2::DOUBLE AS threshold)
SELECT division, sub_division, n_rows, region_group,
       count(*) OVER (PARTITION BY division, region_group)::INT AS group_size
FROM {{region_groups}}
JOIN (SELECT division, sub_division, count(*) AS n_rows FROM labelled GROUP BY ALL) USING (division, sub_division)
