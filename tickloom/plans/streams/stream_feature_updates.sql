SELECT symbol, bar_interval, ts, close, bar_count, return_1, ema_9, ema_21, vwap
FROM {{indicators}}
WHERE source = 'reconciled' AND recency = 1
