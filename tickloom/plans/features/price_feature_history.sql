SELECT symbol, bar_interval, ts, return_1, return_5, log_return_1, candle_body, upper_wick, lower_wick
    FROM {{indicators}}
