WITH ticks AS (SELECT * FROM market_ticks WHERE ts >= '2026-11-02 19:50:00+00' AND ts < '2026-11-03 19:55:00+00')
SELECT * EXCLUDE (tick_count) FROM {{tick_candles ingestion_timestamp, price}} WHERE bar_interval IN ('1m', '5m')
