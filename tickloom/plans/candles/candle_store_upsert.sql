SELECT * EXCLUDE (topic, message_id, ingest_seq),
       CASE WHEN count(ingest_seq) OVER candle = 0 THEN 'inserted' WHEN count(message_id) OVER candle = 0
           THEN 'untouched'
            WHEN message_id IS NULL THEN 'kept' ELSE 'replaced' END AS outcome
FROM (SELECT * FROM {{published_candles}} UNION ALL BY NAME SELECT * FROM {{current_candles}})
WINDOW candle AS (PARTITION BY symbol, bar_interval, ts, source)
QUALIFY row_number() OVER (candle ORDER BY created_at DESC, message_id DESC NULLS LAST) = 1
