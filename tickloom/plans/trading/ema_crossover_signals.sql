WITH spreads AS (
    SELECT *, if(abs(ema_9 - ema_21) <= 1e-9, 0, ema_9 - ema_21) AS spread,
           lag(spread) OVER (PARTITION BY symbol ORDER BY ts) AS earlier
    FROM {{indicators}} WHERE bar_interval = '1m'
),
decided AS (
    SELECT *, spread - earlier AS move,
           CASE WHEN spread > 0 AND earlier <= 0 THEN 'BUY' WHEN spread < 0 AND earlier >= 0 THEN 'SELL' END AS signal
    FROM spreads
)
SELECT * FROM {{as_signals ema_crossover}}
