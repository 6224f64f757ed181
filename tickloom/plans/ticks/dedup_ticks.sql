SELECT symbol, ts, price, volume, event_id, ingestion_timestamp, bid, ask, source, count(*) OVER tick AS copies
FROM market_ticks
WINDOW tick AS (PARTITION BY symbol, ts, price, volume)
QUALIFY row_number() OVER (tick ORDER BY ingestion_timestamp, bid NULLS FIRST, ask NULLS FIRST, event_id, source) = 1
