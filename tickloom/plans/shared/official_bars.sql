SELECT * EXCLUDE (bar_id, created_at, valid) FROM {{normalized_bars}}
QUALIFY row_number() OVER (PARTITION BY symbol, bar_interval, ts ORDER BY created_at DESC, bar_id DESC) = 1 AND valid
