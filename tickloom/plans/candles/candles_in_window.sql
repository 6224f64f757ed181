SELECT * EXCLUDE (ingest_seq, created_at), row_number()
    OVER (PARTITION BY symbol, bar_interval, source ORDER BY ts) AS ordinal
FROM {{current_candles}}
WHERE ts >= '2026-10-30 19:50:00+00' AND ts < '2026-11-03 19:50:00+00'
