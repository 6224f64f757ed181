WITH candles AS {{current_candles}},
reconciled AS (SELECT * FROM candles WHERE source = 'reconciled'),
live_official AS (SELECT * FROM candles WHERE source = 'yahoo_finance' AND bar_interval IN ('1m', '5m')),
checks(check_name, measured, passed) AS (
    SELECT 'tick_age_minutes', (epoch_us({{now}}) - epoch_us(max(ts))) / 6e7 AS m, m <= 2 FROM market_ticks
    UNION ALL SELECT 'raw_candles', count(*) AS m, m > 0 FROM candles WHERE source = 'yahoo_finance'
    UNION ALL SELECT 'calculated_candles', count(*) AS m, m > 0 FROM candles WHERE source = 'spark_streaming'
    UNION ALL SELECT 'reconciled_candles', count(*) AS m, m > 0 FROM reconciled
    UNION ALL SELECT 'coverage', count(reconciled.source) / nullif(count(*), 0) AS m, m >= 0.99
              FROM live_official LEFT JOIN reconciled USING (symbol, bar_interval, ts)
    UNION ALL SELECT 'ohlc_violations', count(*) AS m, m = 0 FROM candles WHERE {{is_unsound}}
    UNION ALL SELECT 'duplicate_keys', count(*) - count(DISTINCT (symbol, bar_interval, ts)) AS m, m = 0 FROM reconciled
    UNION ALL SELECT 'latency_p95_seconds', quantile_cont({{latency}}, 0.95::DOUBLE) AS m, m <= 5 FROM market_ticks
    UNION ALL SELECT 'feature_age_minutes', (epoch_us({{now}}) - epoch_us(max(computed_at))) / 6e7 AS m, m <= 1
              FROM market_features WHERE bar_interval = '1m'
    UNION ALL SELECT 'fallback_series', count(DISTINCT (symbol, bar_interval)) AS m, m = 0
              FROM live_official ANTI JOIN reconciled USING (symbol, bar_interval)
)
SELECT check_name, measured::DOUBLE AS measured, passed IS TRUE AS passed FROM checks
UNION ALL
SELECT 'verdict', count(*), count(*) = 0 FROM checks WHERE passed IS NOT TRUE
