PIVOT (
    SELECT * FROM market_features
    QUALIFY ts = max(ts) OVER (PARTITION BY symbol, bar_interval)
        AND row_number() OVER (PARTITION BY symbol, bar_interval, ts, feature_name ORDER BY computed_at DESC,
            feature_value DESC) = 1
)
ON feature_name IN ('return_1', 'return_5', 'log_return_1', 'candle_body', 'upper_wick', 'lower_wick', 'ema_9',
    'ema_21', 'rsi_14',
                    'atr_14', 'rolling_std_10', 'relative_volume', 'vwap', 'context_spy_return_1',
                        'context_qqq_return_1')
USING first(feature_value)
GROUP BY symbol, bar_interval, ts
