SELECT {{json_text event_id}} AS event_id, {{json_text symbol}} AS symbol, {{json_text interval}} AS bar_interval,
       {{json_time timestamp}} AS ts, {{json_number open}} AS open, {{json_number high}} AS high,
       {{json_number low}} AS low, {{json_number close}} AS close, {{json_number volume}} AS volume,
       {{json_text source}} AS source, {{json_time created_at}} AS created_at,
       {{json_text reconciliation_status}} AS reconciliation_status, topic, message_id
FROM {{validated candle}}
WHERE strictly_valid AND topic IN ('market.candles.raw', 'market.candles.calculated')
