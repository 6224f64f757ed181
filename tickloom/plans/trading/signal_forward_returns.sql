SELECT * EXCLUDE (ts) FROM {{scored_signals}}
