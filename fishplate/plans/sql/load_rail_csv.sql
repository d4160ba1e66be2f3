FROM {{loaded_rail}}
