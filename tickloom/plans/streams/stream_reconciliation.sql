WITH newest AS (
    SELECT * FROM {{published_candles}}
    QUALIFY row_number() OVER (PARTITION BY topic, symbol, bar_interval, ts ORDER BY created_at DESC,
        message_id DESC) = 1
),
official AS (SELECT * FROM newest WHERE topic = 'market.candles.raw'),
calculated AS (SELECT * FROM newest WHERE topic = 'market.candles.calculated')
SELECT * EXCLUDE (event_id) FROM {{reconciled_sides}}
