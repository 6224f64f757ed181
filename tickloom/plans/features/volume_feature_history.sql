SELECT symbol, bar_interval, ts, relative_volume, vwap FROM {{indicators}}
