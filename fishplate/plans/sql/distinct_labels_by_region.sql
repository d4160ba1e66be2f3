SELECT division, subdivision, list_sort(list_distinct(list(exception_type))) AS exception_types,
       count(DISTINCT exception_type)::INT AS n_classes
FROM {{geometry}} WHERE division IS NOT NULL AND subdivision IS NOT NULL
GROUP BY division, subdivision
