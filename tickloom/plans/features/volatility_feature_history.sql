SELECT symbol, bar_interval, ts, atr_14, rolling_std_10 FROM {{indicators}}
