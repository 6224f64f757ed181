SELECT * FROM {{trusted_bars}} WHERE bar_interval = '1m'
