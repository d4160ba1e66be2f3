SELECT * EXCLUDE (n_bad_cells) FROM {{loaded_rail}}
