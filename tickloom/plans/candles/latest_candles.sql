SELECT event_id, symbol, bar_interval, ts, open, high, low, close, volume, source,
       (row_number() OVER (PARTITION BY symbol, bar_interval, source ORDER BY ts DESC))::INT AS recency
FROM {{current_candles}}
QUALIFY recency <= 100
