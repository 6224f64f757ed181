SELECT symbol, bar_interval, ts, ema_9, ema_21, rsi_14 FROM {{indicators}}
