WITH bars AS (SELECT * FROM {{indicators}} WHERE source = 'reconciled'),
ages AS (
    SELECT symbol, bar_interval, ts,
           max(created_at) OVER (PARTITION BY symbol, bar_interval ORDER BY ts ROWS 49 PRECEDING) AS inputs_at
    FROM {{current_candles}} WHERE source = 'reconciled'
),
wide AS (
    SELECT b.* EXCLUDE (source, close, recency, bar_count, context_return),
           spy.context_return AS context_spy_return_1, qqq.context_return AS context_qqq_return_1
    FROM bars b
    ASOF LEFT JOIN (SELECT * FROM bars WHERE symbol = 'SPY') spy ON spy.bar_interval = b.bar_interval AND spy.ts <= b.ts
    ASOF LEFT JOIN (SELECT * FROM bars WHERE symbol = 'QQQ') qqq ON qqq.bar_interval = b.bar_interval AND qqq.ts <= b.ts
),
fresh AS (UNPIVOT wide ON COLUMNS(* EXCLUDE (symbol, bar_interval, ts)) INTO NAME feature_name VALUE feature_value),
stored AS (
    SELECT symbol, bar_interval, ts, feature_name, max(computed_at) AS stored_at FROM market_features GROUP BY ALL
)
SELECT symbol, bar_interval, ts, feature_name, feature_value, greatest({{now}}, inputs_at) AS computed_at,
       if(stored_at IS NULL, 'missing', 'outdated') AS reason
FROM fresh JOIN ages USING (symbol, bar_interval, ts) LEFT JOIN stored USING (symbol, bar_interval, ts, feature_name)
WHERE stored_at IS NULL OR stored_at < inputs_at
