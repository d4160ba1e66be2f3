WITH examples AS (FROM {{sparse_examples}}), dense AS (
    SELECT indices, feature_values,
           unnest(generate_series(1, (SELECT max(list_max(indices)) FROM examples)))::INT AS feature_index
    FROM examples
)
SELECT feature_index, {{vector_statistics}}
FROM (SELECT feature_index, coalesce(feature_values[list_position(indices, feature_index)], 0) AS number FROM dense)
GROUP BY feature_index
