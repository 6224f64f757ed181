-- The current candles of each series' trusted source, numbered from both ends.
SELECT *,
       row_number() OVER (PARTITION BY symbol, bar_interval ORDER BY ts) AS place,
       row_number() OVER (PARTITION BY symbol, bar_interval ORDER BY ts DESC) AS recency
FROM (
    SELECT * FROM {{current_candles}}
    QUALIFY source = if(bool_or(source = 'reconciled') OVER (PARTITION BY symbol, bar_interval), 'reconciled',
        'yahoo_finance')
)
