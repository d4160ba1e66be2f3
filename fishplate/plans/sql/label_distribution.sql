WITH labelled AS (FROM {{rail_labelled}})
SELECT * RENAME (label AS defect_type) FROM {{label_shares}}
