SELECT event_id, feature_name, f.ts AS feature_ts, computed_at, feature_value
FROM market_signals s
JOIN market_features f ON f.symbol = s.symbol AND bar_interval = '1m' AND f.ts <= s.ts AND computed_at <= s.ts
QUALIFY row_number() OVER (PARTITION BY event_id, feature_name ORDER BY f.ts DESC, computed_at DESC,
    feature_value DESC) = 1
