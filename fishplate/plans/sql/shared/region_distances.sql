(SELECT a.division, a.sub_division, b.division AS peer_division, b.sub_division AS peer_sub_division,
        sum((a.share - b.share) ^ 2 / (a.share + b.share)) AS distance,
        sum((a.n_rows - b.n_rows) ^ 2 / (a.n_rows + b.n_rows)) AS count_distance
 FROM {{label_shares}} AS a JOIN {{label_shares}} AS b USING (label)
 WHERE a.n_rows + b.n_rows > 0
 GROUP BY ALL)
