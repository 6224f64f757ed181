SELECT *, coverage - lag(coverage IGNORE NULLS) OVER (PARTITION BY bar_interval ORDER BY hour_start) AS coverage_change
FROM (
    SELECT bar_interval, date_trunc('hour', ts) AS hour_start,
           count(*) FILTER (source = 'yahoo_finance') AS raw_candles,
           count(*) FILTER (source = 'spark_streaming') AS calculated_candles,
           count(*) FILTER (source = 'reconciled') AS reconciled_candles,
           count(*) FILTER {{is_unsound}} AS violations,
           count(*) FILTER (source = 'yahoo_finance' AND has_calculated) / nullif(raw_candles, 0) AS coverage
    FROM (
        SELECT *, bool_or(source = 'spark_streaming') OVER (PARTITION BY symbol, bar_interval, ts) AS has_calculated
        FROM {{current_candles}} WHERE bar_interval IN ('1m', '5m')
    )
    GROUP BY 1, 2
)
