SELECT * FROM {{current_positions}}
