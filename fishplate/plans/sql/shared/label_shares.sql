(SELECT division, sub_division, label, coalesce(n, 0) AS n_rows, n_rows / total AS share
 FROM (SELECT division, sub_division, count(*) AS total,
              unnest((SELECT list(DISTINCT label) FROM labelled)) AS label
       FROM labelled GROUP BY division, sub_division)
 LEFT JOIN (SELECT *, count(*) AS n FROM labelled GROUP BY ALL) USING (division, sub_division, label))
