WITH official AS (SELECT * FROM {{current_candles}} WHERE source = 'yahoo_finance'),
calculated AS (SELECT * FROM {{current_candles}} WHERE source = 'spark_streaming')
SELECT * EXCLUDE (reconciliation_status), 'reconciled' AS source, {{now}} AS created_at, reconciliation_status,
       event_id <> '' AND {{is_symbol symbol}} AND least(open, high, low, close, volume) >= 0 AS valid
FROM {{reconciled_sides}}
