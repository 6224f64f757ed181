WITH newest AS (SELECT * FROM {{indicators}} WHERE recency = 1 AND bar_interval = '1m')
UNPIVOT (
    SELECT * EXCLUDE (source, close, recency, bar_count, context_return),
           (SELECT context_return FROM newest WHERE symbol = 'SPY') AS context_spy_return_1,
           (SELECT context_return FROM newest WHERE symbol = 'QQQ') AS context_qqq_return_1
    FROM newest
) ON COLUMNS(* EXCLUDE (symbol, bar_interval, ts)) INTO NAME feature_name VALUE feature_value
