(WITH split AS (
     SELECT line_id, [token FOR token IN string_split(line_text, ' ') IF token <> ''] AS tokens FROM libsvm_lines
 ), parsed AS (
     SELECT line_id, try_cast(tokens[1] AS DOUBLE) AS label,
            [try_cast(split_part(pair, ':', 1) AS INT) FOR pair IN tokens[2:]] AS indices,
            [try_cast(split_part(pair, ':', 2) AS DOUBLE) FOR pair IN tokens[2:]] AS feature_values
     FROM split
     WHERE regexp_full_match(tokens[1], {{decimal}})
       AND false NOT IN [regexp_full_match(pair, '\d+:' || {{decimal}}) FOR pair IN tokens[2:]]
 )
 FROM parsed
 WHERE isfinite(label) AND false NOT IN [isfinite(x) FOR x IN feature_values]
   AND indices = list_sort(list_distinct(indices)) AND 0 NOT IN indices)
