SELECT * FROM {{normalized_bars}}
