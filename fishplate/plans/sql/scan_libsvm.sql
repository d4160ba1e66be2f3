SELECT *, coalesce(max(list_max(indices)) OVER (), 0) AS n_features FROM {{sparse_examples}}
