SELECT symbol, bar_interval, source, filled + to_microseconds({{interval_micros}}) AS gap_start,
       lead(filled) OVER (PARTITION BY symbol, bar_interval, source, filled::DATE ORDER BY filled) AS gap_end,
       (epoch_us(gap_end) - epoch_us(gap_start)) // {{interval_micros}} AS missing_count
FROM (SELECT *, {{bar_start ts}} AS filled FROM market_candles WHERE bar_interval IN ('1m', '5m', '15m', '30m', '1h'))
QUALIFY missing_count > 0
