SELECT * FROM market_candles
QUALIFY row_number() OVER (PARTITION BY symbol, bar_interval, ts, source ORDER BY created_at DESC, ingest_seq DESC) = 1
