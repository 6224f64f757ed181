SELECT * EXCLUDE (valid, ingest_seq)
FROM (
    SELECT * FROM {{reconciled_store}} WHERE valid
    UNION ALL BY NAME
    SELECT * FROM {{current_candles}} WHERE source = 'reconciled'
)
QUALIFY row_number() OVER (PARTITION BY symbol, bar_interval, ts ORDER BY created_at DESC, ingest_seq NULLS FIRST) = 1
