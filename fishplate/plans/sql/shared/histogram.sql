(WITH ranges AS (
     SELECT column_name, bins, if(min(x) = max(x), 0.5, 0) AS pad, min(x) - pad AS lo, max(x) + pad AS hi
     FROM binned_values GROUP BY column_name, bins
 ), counts AS (
     SELECT column_name, least(floor((x - lo) * bins / (hi - lo)), bins - 1)::INT AS bin_no, count(*) AS n
     FROM binned_values JOIN ranges USING (column_name, bins) GROUP BY ALL
 )
 SELECT column_name, bin_no, lo + bin_no * (hi - lo) / bins AS lower_edge,
        lo + (bin_no + 1) * (hi - lo) / bins AS upper_edge, coalesce(n, 0) AS n_rows
 FROM (SELECT *, unnest(range(bins))::INT AS bin_no FROM ranges) LEFT JOIN counts USING (column_name, bin_no))
