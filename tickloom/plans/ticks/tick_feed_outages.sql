SELECT *, (SELECT count(*) FROM {{current_candles}} c
           WHERE c.symbol = s.symbol AND bar_interval = '1m' AND source = 'yahoo_finance' AND volume > 0
             AND ts > silent_from AND ts + INTERVAL 1 MINUTE <= silent_until) AS traded_minutes
FROM (
    SELECT symbol, lag(ts) OVER (PARTITION BY symbol, ts::DATE ORDER BY ts) AS silent_from, ts AS silent_until,
           (epoch_us(silent_until) - epoch_us(silent_from)) / 1e6 AS silent_seconds
    FROM market_ticks
) s
WHERE silent_seconds > 120
