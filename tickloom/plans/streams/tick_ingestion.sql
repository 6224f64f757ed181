SELECT event_id, symbol, ts, received_at AS ingestion_timestamp, price, volume, bid, ask, 'yahoo_finance' AS source
FROM {{read_frames}}
WHERE stage = 'tick'
