SELECT * EXCLUDE (ingest_seq), ingest_seq, (year(ts) * 100 + month(ts))::INT AS store_month FROM {{current_candles}}
