SELECT *, {{now}} AS created_at
FROM {{official_bars}} SEMI JOIN {{watched_symbols}} USING (symbol)
WHERE bar_interval IN ('1m', '5m') AND ts < {{now}}
  AND ts >= {{now}} - INTERVAL 5 MINUTE - to_microseconds({{interval_micros}})
