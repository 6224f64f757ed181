WITH ticks AS (SELECT * FROM market_ticks)
SELECT * FROM {{tick_candles ingestion_timestamp, price}}
