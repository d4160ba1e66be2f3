[(size - c[1]) ^ 2 + (mgt - c[2]) ^ 2 + (age - c[3]) ^ 2 FOR c IN centres] AS squared,
(list_grade_up([round(d, 6) FOR d IN squared])[1] - 1)::INT AS cluster_id,
sqrt(squared[cluster_id + 1]) AS distance
