SELECT symbol, ts, bar_interval, feature_name, feature_value, {{now}} AS computed_at FROM {{newest_features}}
