SELECT symbol, bar_interval,
       (row_number() OVER (PARTITION BY symbol, bar_interval ORDER BY ts DESC, computed_at DESC, feature_name,
           feature_value))::INT AS recency,
       ts, feature_name, feature_value, computed_at
FROM market_features
QUALIFY recency <= 100
